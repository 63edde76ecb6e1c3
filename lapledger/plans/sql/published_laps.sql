-- Each lap of a championship round with all that the published tables say of it.
WITH described AS (
    SELECT lap.*, season_year, humidity, rainfall, track_temp, stop.pit_duration,
        list_transform([
            lap_time_us, sector1_us, sector2_us, sector3_us,
            min(lap_time_us) FILTER (lap_time_us > 0) OVER (PARTITION BY weekend_id, session_code),
            min(lap_time_us) FILTER (lap_time_us > 0) OVER (PARTITION BY weekend_id, session_code, driver_number)
        ], ${clock_text}) AS times,
        list_transform([compound, lap.team_name, lap.driver_code, full_name, event_name], ${blank_to_zero}) AS texts
    FROM (SELECT DISTINCT * FROM laps) lap
    JOIN race_schedule USING (weekend_id)
    JOIN (${lap_weather_asof}) USING (weekend_id, session_code, driver_number, lap_number)
    LEFT JOIN (${latest_results}) USING (weekend_id, session_code, driver_number)
    LEFT JOIN (${completed_stops}) stop USING (weekend_id, driver_number, lap_number)
    WHERE race_round > 0
)
SELECT weekend_id, session_code, driver_number AS car_no, lap_number AS lap_no, lap_start_us, lap_end_us,
    times[1] AS lap_time, times[2] AS s1_time, times[3] AS s2_time, times[4] AS s3_time,
    times[5] AS pole_lap, times[6] AS fastest_lap,
    texts[1] AS compound, texts[2] AS team_name, texts[3] AS driver_identifier, texts[4] AS driver_name,
    texts[5] AS race_name, season_year, tyre_life, fresh_tyre AS fresh_set, stint AS race_stint,
    is_accurate, is_personal_best, pit_out_us AS time_out, pit_in_us AS time_in, pit_duration,
    humidity, rainfall, track_temp
FROM described
