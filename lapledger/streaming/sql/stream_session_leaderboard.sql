WITH cars AS (
    SELECT weekend_id, session_code, driver_number,
        count(DISTINCT lap_number) AS lap_count, max(lap_number) AS last_lap,
        last(lap_time_us ORDER BY lap_number) AS last_lap_us, min(lap_time_us) FILTER (lap_time_us > 0) AS best_lap_us
    FROM laps
    GROUP BY weekend_id, session_code, driver_number
)
SELECT *, best_lap_us - min(best_lap_us) OVER board AS gap_us,
    CASE WHEN best_lap_us IS NOT NULL THEN rank() OVER board END::INT AS standing
FROM cars
WINDOW board AS (PARTITION BY weekend_id, session_code ORDER BY best_lap_us NULLS LAST)
