WITH changes AS (
    SELECT weekend_id, driver_number, driver_ref, team_ref, finish_position, grid_position, status_text, points,
        DATE '2024-05-12' AS extract_date, CASE WHEN is_new THEN 'inserted' ELSE 'updated' END AS change_kind
    FROM (${compared_results}) JOIN race_schedule USING (weekend_id)
    WHERE race_round > 0 AND (is_new OR changed_columns <> '')
)
SELECT * FROM changes
UNION ALL
SELECT DISTINCT *, 'kept' FROM stored_results ANTI JOIN changes USING (weekend_id, driver_number)
