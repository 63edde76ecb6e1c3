SELECT series_id, season_year, race_round, driver_number, doc_id, surname AS driver_name,
    driver_code AS driver_identifier, team_ref AS team_id, place AS quali_pos, q1_time, q2_time, q3_time
FROM (${document_entries})
WHERE endpoint = 'qualifying' AND driver_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, season_year, race_round, driver_number ORDER BY fetched_at DESC, doc_id DESC, entry_no DESC
) = 1
