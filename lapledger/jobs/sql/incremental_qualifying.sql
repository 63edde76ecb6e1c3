SELECT series_id, season_year, race_round, race_name, race_date AS quali_date, surname AS driver_name,
    try_cast(regexp_extract(driver_number, '^[0-9]{1,9}$') AS INT) AS driver_no, driver_code AS driver_identifier,
    place AS quali_pos, team_ref AS team_id, q1_time, q2_time, q3_time
FROM (${document_entries}) JOIN (${load_marks}) USING (series_id)
WHERE endpoint = 'qualifying' AND is_current AND race_round > 0 AND season_year = year(mark) AND race_date > mark
    AND COLUMNS(['race_name', 'surname', 'driver_number', 'driver_code', 'position_text', 'team_ref']) IS NOT NULL
