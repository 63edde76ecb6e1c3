WITH steps AS (
    SELECT *, lead(session_time_us) OVER car - session_time_us AS step_us, lead(n_gear) OVER car AS next_gear
    FROM (SELECT DISTINCT * FROM car_samples)
    WINDOW car AS (PARTITION BY weekend_id, session_code, driver_number ORDER BY session_time_us)
)
SELECT weekend_id, session_code, driver_number, n_gear, count(*) AS samples,
    coalesce(sum(step_us) FILTER (step_us <= 10000000), 0)::BIGINT AS time_us,
    time_us / nullif(sum(time_us) OVER (PARTITION BY weekend_id, session_code, driver_number), 0) AS time_share,
    count(*) FILTER (step_us <= 10000000 AND next_gear > n_gear AND next_gear <= 8) AS upshifts,
    count(*) FILTER (step_us <= 10000000 AND next_gear < n_gear AND next_gear >= 1) AS downshifts
FROM steps
WHERE n_gear BETWEEN 1 AND 8
GROUP BY weekend_id, session_code, driver_number, n_gear
