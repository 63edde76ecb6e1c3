SELECT weekend_id, session_time_us, car_no, lap_time, lap_no, s1_time, s2_time, s3_time, compound, tyre_life,
    race_stint, team_name, driver_identifier, is_accurate, season_year, race_name, pole_lap,
    humidity, rainfall AS occur_of_rain_quali, track_temp, revs_per_min, car_speed, gear_no, throttle_pressure
FROM (${published_samples})
WHERE session_code = 'Q' AND season_year BETWEEN 2018 AND 2022
