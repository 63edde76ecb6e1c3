SELECT series_id, season_year, team_ref, count(*) AS stops, min(pit_duration) AS fastest_us,
    median(pit_duration::DOUBLE) AS median_us,
    rank() OVER (PARTITION BY series_id, season_year ORDER BY median(pit_duration::DOUBLE))::INT AS pit_rank
FROM (${completed_stops}) JOIN (${race_entries}) USING (weekend_id, driver_number)
WHERE team_ref <> ''
GROUP BY series_id, season_year, team_ref
