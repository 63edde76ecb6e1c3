WITH feed_rows AS (
    SELECT 'result' AS feed, weekend_id, session_code, driver_number, 0 AS item FROM session_results
    UNION SELECT 'lap', weekend_id, session_code, driver_number, lap_number FROM laps
    UNION SELECT 'weather', weekend_id, session_code, NULL, session_time_us FROM weather_samples
    UNION SELECT 'sample', weekend_id, session_code, driver_number, session_time_us FROM car_samples
)
SELECT weekend_id, session_code, count(DISTINCT driver_number) AS drivers,
    count(DISTINCT driver_number) FILTER (feed = 'lap') AS drivers_with_laps,
    count(DISTINCT driver_number) FILTER (feed = 'sample') AS drivers_with_telemetry,
    count(*) FILTER (feed = 'lap') AS lap_rows,
    count(*) FILTER (feed = 'weather') AS weather_rows,
    count(*) FILTER (feed = 'sample') AS sample_rows,
    lap_rows > 0 AND weather_rows > 0 AND sample_rows > 0 AS loadable
FROM feed_rows
GROUP BY weekend_id, session_code
