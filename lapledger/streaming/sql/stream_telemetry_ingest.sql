SELECT weekend_id, session_code, driver_number, count(*) AS samples,
    min(sampled_at) AS first_at, max(sampled_at) AS last_at,
    count(*) FILTER (rpm IS NULL OR speed IS NULL OR n_gear IS NULL OR throttle IS NULL) AS incomplete,
    coalesce(sum(n_gear), 0)::BIGINT AS gear_sum
FROM (SELECT DISTINCT * FROM car_samples)
GROUP BY weekend_id, session_code, driver_number
