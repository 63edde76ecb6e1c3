SELECT weekend_id, session_code, driver_number, lap_number, count(session_time_us) AS samples,
    avg(speed) FILTER (isfinite(speed)) AS mean_speed, max(speed) FILTER (isfinite(speed)) AS top_speed,
    avg(rpm) FILTER (isfinite(rpm)) AS mean_rpm, avg(throttle) FILTER (isfinite(throttle)) AS mean_throttle,
    max(n_gear) AS top_gear
FROM (SELECT DISTINCT weekend_id, session_code, driver_number, lap_number FROM laps)
LEFT JOIN (${samples_on_laps}) USING (weekend_id, session_code, driver_number, lap_number)
GROUP BY weekend_id, session_code, driver_number, lap_number
