SELECT series_id, season_year, race_round, race_name, track_name, race_date, surname AS driver_name,
    permanent_number AS driver_no, driver_code AS driver_identifier, team_ref AS team_id, grid AS start_pos,
    place AS finishing_pos, fastest_lap, points, status AS race_status
FROM (${document_entries}) JOIN (${load_marks}) USING (series_id)
WHERE endpoint = 'results' AND is_current AND race_round > 0 AND season_year = year(mark) AND race_date > mark
    AND COLUMNS([
        'race_name', 'track_name', 'surname', 'permanent_text', 'driver_code', 'team_ref',
        'grid_text', 'position_text', 'points_text', 'status'
    ]) IS NOT NULL
