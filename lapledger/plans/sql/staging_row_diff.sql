WITH source_rows AS (
    SELECT weekend_id, driver_number, driver_ref, team_ref, finish_position, grid_position, status_text, points
    FROM (${latest_results})
    WHERE session_code = 'R' AND weekend_id IN (SELECT weekend_id FROM stored_results)
), stored_rows AS (
    SELECT * EXCLUDE (extract_date) FROM stored_results
)
SELECT 'source' AS side, * FROM (FROM source_rows EXCEPT ALL FROM stored_rows)
UNION ALL
SELECT 'stored', * FROM (FROM stored_rows EXCEPT ALL FROM source_rows)
