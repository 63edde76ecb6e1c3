SELECT weekend_id, session_code, driver_number, lap_number, lap_time_us,
    list_transform([lap_time_us], ${clock_text})[1] AS fastest_lap, compound, tyre_life,
    rank() OVER (PARTITION BY weekend_id, session_code ORDER BY lap_time_us)::INT AS session_rank
FROM (
    SELECT * FROM laps
    WHERE lap_time_us > 0
    QUALIFY row_number() OVER (
        PARTITION BY weekend_id, session_code, driver_number ORDER BY lap_time_us, lap_number
    ) = 1
)
