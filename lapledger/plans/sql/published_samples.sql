-- Each sample on each published lap of a session that has weather.
SELECT lap.*, session_time_us,
    rpm AS revs_per_min, speed AS car_speed, n_gear AS gear_no, throttle AS throttle_pressure
FROM (${published_laps}) lap
JOIN (SELECT DISTINCT *, driver_number AS car_no FROM car_samples) USING (weekend_id, session_code, car_no)
JOIN (SELECT DISTINCT weekend_id, session_code FROM weather_samples) USING (weekend_id, session_code)
WHERE lap_start_us <= session_time_us AND session_time_us < lap_end_us
