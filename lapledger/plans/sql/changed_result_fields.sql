SELECT weekend_id, driver_number, changed_columns, stored_position, finish_position AS new_position,
    CASE WHEN isfinite(points) THEN points ELSE 0 END
        - CASE WHEN isfinite(stored_points) THEN stored_points ELSE 0 END AS points_delta
FROM (${compared_results})
WHERE NOT is_new AND changed_columns <> ''
