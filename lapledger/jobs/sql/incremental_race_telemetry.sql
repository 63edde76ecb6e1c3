SELECT * FROM (${race_telemetry}) WHERE weekend_id IN (SELECT weekend_id FROM (${races_since_mark}))
