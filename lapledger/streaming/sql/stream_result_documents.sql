SELECT series_id, season_year, race_round, entry_no, doc_id, race_name, driver_number, driver_ref, team_ref,
    grid AS start_pos, place AS finishing_pos, points, fastest_lap, status AS race_status
FROM (${document_entries})
WHERE endpoint = 'results' AND is_current
