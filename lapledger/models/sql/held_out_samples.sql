-- The samples whose gears are predicted.
SELECT DISTINCT weekend_id, session_code, driver_number, session_time_us, n_gear,
    (n_gear BETWEEN 1 AND 8) IS NOT TRUE AS was_filled
FROM car_samples JOIN race_schedule USING (weekend_id)
WHERE race_round > 0 AND season_year >= 2023 AND speed > 0 AND speed <= 400 AND rpm > 0 AND rpm <= 20000
