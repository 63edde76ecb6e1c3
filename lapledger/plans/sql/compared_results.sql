-- Each car's latest race result beside its stored one.
SELECT source.*, stored.weekend_id IS NULL AS is_new,
    stored.finish_position AS stored_position, stored.points AS stored_points,
    concat_ws(',',
        CASE WHEN source.driver_ref IS DISTINCT FROM stored.driver_ref THEN 'driver_ref' END,
        CASE WHEN source.team_ref IS DISTINCT FROM stored.team_ref THEN 'team_ref' END,
        CASE WHEN source.finish_position IS DISTINCT FROM stored.finish_position THEN 'finish_position' END,
        CASE WHEN source.grid_position IS DISTINCT FROM stored.grid_position THEN 'grid_position' END,
        CASE WHEN source.status_text IS DISTINCT FROM stored.status_text THEN 'status_text' END,
        CASE WHEN source.points IS DISTINCT FROM stored.points THEN 'points' END
    ) AS changed_columns
FROM (${latest_results}) source
LEFT JOIN (SELECT DISTINCT * FROM stored_results) stored USING (weekend_id, driver_number)
WHERE session_code = 'R'
