-- The laps whose times are predicted.
SELECT DISTINCT weekend_id, driver_number, lap_number,
    list_min(list_filter([q1_us, q2_us, q3_us], lambda us: us > 0)) AS quali_us, lap_time_us
FROM laps
JOIN race_schedule USING (weekend_id)
JOIN (${latest_results}) qualifying USING (weekend_id, driver_number)
WHERE laps.session_code = 'R' AND qualifying.session_code = 'Q' AND race_round > 0 AND season_year >= 2023
    AND is_accurate AND lap_time_us > 0 AND quali_us IS NOT NULL
