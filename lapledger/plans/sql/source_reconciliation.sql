WITH weekends AS (
    SELECT weekend_id, doc_id
    FROM race_schedule JOIN (${judged_documents}) USING (series_id, season_year, race_round)
    WHERE endpoint = 'results' AND is_current
        AND weekend_id IN (SELECT weekend_id FROM session_results WHERE session_code = 'R')
), document_side AS (
    SELECT weekend_id, driver_number, entry_no, points AS doc_points,
        try_cast(regexp_extract(grid_text, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS doc_grid
    FROM (${document_entries}) JOIN weekends USING (doc_id)
    WHERE endpoint = 'results' AND driver_number IS NOT NULL
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY weekend_id, driver_number)
), session_side AS (
    SELECT weekend_id, driver_number, session_code, points AS session_points, grid_position AS session_grid
    FROM (${latest_results}) JOIN weekends USING (weekend_id)
    WHERE session_code = 'R'
)
SELECT weekend_id, driver_number,
    CASE WHEN session_code IS NULL THEN 'only_document'
         WHEN entry_no IS NULL THEN 'only_session'
         WHEN doc_points IS DISTINCT FROM session_points OR doc_grid IS DISTINCT FROM session_grid THEN 'differs'
    END AS finding,
    doc_points, session_points, doc_grid, session_grid
FROM document_side FULL JOIN session_side USING (weekend_id, driver_number)
WHERE finding IS NOT NULL
