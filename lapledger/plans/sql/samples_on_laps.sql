-- Each sample with every lap of its car during which it was taken.
SELECT lap.*, session_time_us, rpm, speed, n_gear, throttle, relative_distance
FROM (SELECT DISTINCT * FROM laps) lap
JOIN (SELECT DISTINCT * FROM car_samples) USING (weekend_id, session_code, driver_number)
WHERE lap_start_us <= session_time_us AND session_time_us < lap_end_us
