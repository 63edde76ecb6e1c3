WITH steps AS (
    SELECT weekend_id, session_code, driver_number, session_time_us AS from_us,
        lead(session_time_us) OVER car AS to_us
    FROM car_samples
    WINDOW car AS (PARTITION BY weekend_id, session_code, driver_number ORDER BY session_time_us)
)
SELECT weekend_id, session_code, driver_number, from_us, to_us, to_us - from_us AS gap_us,
    count(*) AS laps_touched, min(lap_number) AS first_lap
FROM steps JOIN (SELECT DISTINCT * FROM laps) USING (weekend_id, session_code, driver_number)
WHERE to_us - from_us > 10000000 AND lap_start_us < to_us AND lap_end_us > from_us
GROUP BY weekend_id, session_code, driver_number, from_us, to_us
HAVING max(least(to_us, lap_end_us) - greatest(from_us, lap_start_us)) > 10000000
