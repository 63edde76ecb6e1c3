WITH marked AS (
    SELECT *, (
        lag(throttle) OVER car BETWEEN 99 AND 100 AND session_time_us - lag(session_time_us) OVER car <= 10000000
    ) IS NOT TRUE AS starts
    FROM (SELECT DISTINCT * FROM car_samples)
    WINDOW car AS (PARTITION BY weekend_id, session_code, driver_number ORDER BY session_time_us)
), numbered AS (
    SELECT *, sum(starts::INT) OVER car AS run
    FROM marked
    WHERE throttle BETWEEN 99 AND 100
    WINDOW car AS (PARTITION BY weekend_id, session_code, driver_number ORDER BY session_time_us)
)
SELECT weekend_id, session_code, driver_number,
    min(session_time_us) AS start_us, max(session_time_us) AS end_us, count(*) AS samples,
    first(speed ORDER BY session_time_us) AS entry_speed, last(speed ORDER BY session_time_us) AS exit_speed,
    max(speed) FILTER (isfinite(speed)) AS top_speed
FROM numbered
GROUP BY weekend_id, session_code, driver_number, run
HAVING count(*) >= 2
