SELECT weekend_id, session_code, car_no, lap_no, season_year, race_name, driver_name, driver_identifier, team_name,
    lap_time, s1_time, s2_time, s3_time, compound, tyre_life, race_stint, is_accurate
FROM (${published_laps})
