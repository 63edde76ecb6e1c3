-- The latest race results of championship rounds, with the place as a number and the points that count.
SELECT *,
    try_cast(regexp_extract(finish_position, '^ *([0-9]{1,9}) *$', 1) AS INT) AS place,
    CASE WHEN isfinite(points) THEN points ELSE 0 END AS scored
FROM (${latest_results}) JOIN race_schedule USING (weekend_id)
WHERE session_code = 'R' AND race_round > 0
