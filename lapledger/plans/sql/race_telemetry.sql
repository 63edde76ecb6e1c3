-- The published race telemetry of all seasons.
SELECT weekend_id, session_time_us, car_no, lap_time, lap_no, time_out, time_in, s1_time, s2_time, s3_time,
    is_personal_best, compound, tyre_life, race_stint, team_name, driver_identifier, is_accurate, season_year,
    race_name, fastest_lap, pit_duration, humidity, rainfall AS occur_of_rain_race, track_temp,
    revs_per_min, car_speed, gear_no, throttle_pressure
FROM (${published_samples})
WHERE session_code = 'R'
