WITH qualifying AS (
    SELECT DISTINCT *, CASE WHEN lap_time_us > 0 THEN lap_time_us END AS timed_us FROM laps WHERE session_code = 'Q'
), poles AS (
    SELECT weekend_id, timed_us AS pole_lap_us, driver_number AS pole_car, lap_number AS pole_lap_number
    FROM qualifying
    WHERE timed_us IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY weekend_id ORDER BY timed_us, lap_end_us NULLS LAST, driver_number, lap_number
    ) = 1
)
SELECT weekend_id, driver_number, lap_number, pole_lap_us, pole_car,
    timed_us - pole_lap_us AS gap_us, 100 * (timed_us - pole_lap_us) / pole_lap_us AS gap_percent,
    (driver_number = pole_car AND lap_number = pole_lap_number) IS TRUE AS is_pole
FROM qualifying LEFT JOIN poles USING (weekend_id)
