WITH stretches AS (
    SELECT weekend_id, driver_number, least(1 + floor(10 * relative_distance), 10)::INT AS minisector,
        count(*) AS samples, avg(speed) AS mean_speed
    FROM (${samples_on_laps}) JOIN (${fastest_laps}) USING (weekend_id, session_code, driver_number, lap_number)
    WHERE session_code = 'Q' AND speed BETWEEN 0 AND 400 AND relative_distance BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT *, max(mean_speed) OVER (PARTITION BY weekend_id, minisector) AS best_speed,
    mean_speed / nullif(best_speed, 0) AS speed_ratio
FROM stretches
