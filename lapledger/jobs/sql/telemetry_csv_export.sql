SELECT DISTINCT weekend_id, session_code, driver_number AS car_no, session_time_us,
    season_year, event_name AS race_name,
    rpm AS revs_per_min, speed AS car_speed, n_gear AS gear_no, throttle AS throttle_pressure,
    DATE '2024-05-12' AS extract_date
FROM car_samples JOIN race_schedule USING (weekend_id)
