SELECT lap.weekend_id, lap.session_code, driver_number, lap_number, session_time_us AS weather_time_us,
    lap_end_us - session_time_us AS weather_age_us, humidity, rainfall, track_temp
FROM (SELECT DISTINCT * FROM laps) lap
ASOF LEFT JOIN weather_samples weather
    ON weather.weekend_id = lap.weekend_id AND weather.session_code = lap.session_code AND lap_end_us >= session_time_us
