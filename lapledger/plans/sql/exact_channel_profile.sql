-- The delivery profile with exact counts of distinct values.
WITH readings AS (
    SELECT date_trunc('month', fetched_at)::DATE AS fetch_month,
        unnest(['rpm', 'speed', 'n_gear', 'throttle', 'distance_m', 'gap_ahead_m']) AS channel,
        unnest([rpm, speed, n_gear, throttle, distance_m, gap_ahead_m]) AS reading
    FROM car_samples
)
SELECT fetch_month, channel, count(*) AS row_count, count(*) - count(usable) AS missing,
    min(usable) AS min_value, max(usable) AS max_value, count(DISTINCT usable) AS distinct_values
FROM (SELECT *, CASE WHEN isfinite(reading) THEN reading END AS usable FROM readings)
GROUP BY fetch_month, channel
