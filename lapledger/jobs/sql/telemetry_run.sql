WITH sessions AS (
    SELECT weekend_id, unnest(['Q', 'R']) AS session_code
    FROM race_schedule
    WHERE race_round > 0 AND season_year BETWEEN 2018 AND 2022
), pairs AS (
    SELECT weekend_id, session_code, count(*) AS pair_count, count(DISTINCT driver_number) AS cars
    FROM (${samples_on_laps})
    GROUP BY weekend_id, session_code
)
SELECT weekend_id, session_code,
    CASE WHEN coalesce(lap_rows, 0) = 0 THEN 'no_laps'
         WHEN weather_rows = 0 THEN 'no_weather'
         WHEN sample_rows = 0 THEN 'no_telemetry'
         ELSE 'loaded'
    END AS outcome,
    CASE WHEN loadable THEN coalesce(pair_count, 0) ELSE 0 END AS rows_written,
    CASE WHEN loadable THEN coalesce(cars, 0) ELSE 0 END AS cars_loaded,
    CASE WHEN loadable THEN drivers_with_laps - coalesce(cars, 0) ELSE 0 END AS cars_skipped
FROM sessions
LEFT JOIN (${session_coverage}) USING (weekend_id, session_code)
LEFT JOIN pairs USING (weekend_id, session_code)
