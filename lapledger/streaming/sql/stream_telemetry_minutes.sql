SELECT weekend_id, session_code, driver_number, date_trunc('minute', sampled_at) AS minute_start,
    count(*) AS samples, count(*) FILTER (brake) AS braking_samples,
    avg(speed) FILTER (isfinite(speed)) AS mean_speed, max(speed) FILTER (isfinite(speed)) AS top_speed,
    max(rpm) FILTER (isfinite(rpm)) AS top_rpm, avg(throttle) FILTER (isfinite(throttle)) AS mean_throttle
FROM (SELECT DISTINCT * FROM car_samples)
GROUP BY ALL
