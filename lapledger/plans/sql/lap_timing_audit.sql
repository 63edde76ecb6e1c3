WITH audited AS (
    SELECT weekend_id, session_code, driver_number, lap_number, copies,
        (lap_time_us > 0) IS NOT TRUE AS untimed,
        (abs(sector1_us + sector2_us + sector3_us - lap_time_us) > 3000) IS TRUE AS sector_mismatch,
        (lap_start_us < lag(lap_end_us) OVER car) IS TRUE AS overlaps_previous,
        greatest(lap_number - lag(lap_number, 1, 0) OVER car - 1, 0) AS laps_missing_before
    FROM (SELECT *, count(*) AS copies FROM laps GROUP BY ALL)
    WINDOW car AS (PARTITION BY weekend_id, session_code, driver_number ORDER BY lap_number)
)
SELECT * FROM audited WHERE copies > 1 OR untimed OR sector_mismatch OR overlaps_previous OR laps_missing_before > 0
