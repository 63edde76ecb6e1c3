WITH silent AS (
    SELECT weekend_id, session_code, driver_number FROM session_results
    UNION SELECT weekend_id, session_code, driver_number FROM laps
    EXCEPT SELECT weekend_id, session_code, driver_number FROM car_samples
)
SELECT weekend_id, session_code, driver_number, full_name AS driver_name, count(DISTINCT lap_number) AS laps_driven
FROM silent
JOIN (SELECT DISTINCT weekend_id, session_code FROM car_samples) USING (weekend_id, session_code)
LEFT JOIN (${latest_results}) USING (weekend_id, session_code, driver_number)
LEFT JOIN laps USING (weekend_id, session_code, driver_number)
GROUP BY weekend_id, session_code, driver_number, full_name
