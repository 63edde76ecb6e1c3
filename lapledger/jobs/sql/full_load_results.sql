SELECT series_id, weekend_id, driver_number AS car_number, texts[1] AS team_name, texts[2] AS forename,
    texts[3] AS surname, place AS finish_pos, grid_position AS start_pos,
    list_transform([race_time_us], ${clock_text})[1] AS race_time,
    texts[4] AS driver_status_update, points AS race_points,
    CASE WHEN place IS NULL THEN 'R'
         WHEN isfinite(grid_position) THEN trunc(grid_position - place)::BIGINT::VARCHAR
    END AS pos_change,
    season_year, texts[5] AS race_name
FROM (
    SELECT *, list_transform([team_name, first_name, last_name, status_text, event_name], ${blank_to_zero}) AS texts
    FROM (${race_entries})
    WHERE season_year IN (2022, 2023)
)
