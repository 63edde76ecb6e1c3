SELECT weekend_id, session_code, driver_number, lap_number, session_time_us,
    session_time_us - lap_start_us AS time_in_lap_us, compound, tyre_life, rpm, speed, n_gear, throttle
FROM (${samples_on_laps})
