SELECT DISTINCT 'lap' AS record_kind, weekend_id, session_code, driver_number AS car_no, lap_number AS lap_no,
    lap_end_us AS session_time_us, lap_time_us, compound, tyre_life
FROM laps
UNION ALL BY NAME
SELECT DISTINCT 'weather' AS record_kind, weekend_id, session_code, session_time_us,
    humidity, rainfall AS occur_of_rain, track_temp
FROM weather_samples
UNION ALL BY NAME
SELECT DISTINCT 'telemetry' AS record_kind, weekend_id, session_code, driver_number AS car_no, session_time_us,
    rpm AS revs_per_min, speed AS car_speed, n_gear AS gear_no, throttle AS throttle_pressure
FROM car_samples
