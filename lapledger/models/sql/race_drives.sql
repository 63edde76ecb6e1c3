-- The drives that are clustered, with their features.
SELECT weekend_id, driver_number, avg(throttle) AS mean_throttle, avg((throttle >= 99)::INT) AS full_throttle_share,
    avg(brake::INT) AS brake_share, avg(rpm) AS mean_rpm
FROM (SELECT DISTINCT * FROM car_samples)
WHERE session_code = 'R' AND speed BETWEEN 1 AND 400 AND rpm BETWEEN 1 AND 20000 AND throttle BETWEEN 0 AND 100
    AND brake IS NOT NULL
GROUP BY weekend_id, driver_number
HAVING count(*) >= 50
