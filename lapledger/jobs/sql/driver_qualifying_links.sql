-- The links between drivers and qualifying sessions, without surrogate keys.
SELECT series_id, season_year, race_round, driver_ref, min(place) AS quali_pos
FROM (${document_entries})
WHERE endpoint = 'qualifying' AND is_current AND driver_ref <> ''
GROUP BY ALL
