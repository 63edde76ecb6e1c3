WITH qualifying AS (
    SELECT DISTINCT weekend_id, driver_number
    FROM (${document_entries}) JOIN race_schedule USING (series_id, season_year, race_round)
    WHERE endpoint = 'qualifying' AND is_current AND driver_number IS NOT NULL
), facts AS (
    SELECT 'fact_result' AS fact, weekend_id FROM (${race_entries})
    UNION ALL SELECT 'fact_qualifying', weekend_id FROM qualifying
    UNION ALL SELECT 'fact_lap', weekend_id FROM (SELECT DISTINCT * FROM laps)
    UNION ALL SELECT 'fact_telemetry', weekend_id FROM (${samples_on_laps})
    UNION ALL
    SELECT 'fact_telemetry', weekend_id
    FROM (SELECT DISTINCT weekend_id, session_code, driver_number, session_time_us FROM car_samples)
    ANTI JOIN (${samples_on_laps}) USING (weekend_id, session_code, driver_number, session_time_us)
)
SELECT series_id, season_year, fact, count(DISTINCT weekend_id) AS races, count(*) AS row_count
FROM facts JOIN race_schedule USING (weekend_id)
WHERE race_round > 0
GROUP BY series_id, season_year, fact
