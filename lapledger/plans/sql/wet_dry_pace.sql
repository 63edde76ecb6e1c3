WITH ratios AS (
    SELECT weekend_id, session_code, driver_number, lap_number,
        lap_time_us / median(lap_time_us::DOUBLE) OVER (PARTITION BY weekend_id, lap_number) AS ratio
    FROM (SELECT DISTINCT * FROM laps)
    WHERE session_code = 'R' AND is_accurate AND lap_time_us > 0
)
SELECT series_id, season_year, driver_ref, rainfall,
    count(*) AS lap_count, count(DISTINCT weekend_id) AS races, avg(ratio) AS pace_ratio
FROM ratios
JOIN (${lap_weather_asof}) USING (weekend_id, session_code, driver_number, lap_number)
JOIN (${race_entries}) USING (weekend_id, session_code, driver_number)
WHERE rainfall IS NOT NULL AND driver_ref <> ''
GROUP BY series_id, season_year, driver_ref, rainfall
