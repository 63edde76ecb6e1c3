WITH cars AS (
    SELECT weekend_id, session_code, driver_number,
        min(sector1_us) FILTER (sector1_us > 0) AS best_s1_us,
        min(sector2_us) FILTER (sector2_us > 0) AS best_s2_us,
        min(sector3_us) FILTER (sector3_us > 0) AS best_s3_us,
        min(lap_time_us) FILTER (lap_time_us > 0) AS best_lap_us
    FROM laps
    GROUP BY weekend_id, session_code, driver_number
)
SELECT *, best_s1_us + best_s2_us + best_s3_us AS ideal_us, best_lap_us - ideal_us AS lost_us,
    min(best_s1_us) OVER whole + min(best_s2_us) OVER whole + min(best_s3_us) OVER whole AS session_ideal_us
FROM cars
WINDOW whole AS (PARTITION BY weekend_id, session_code)
