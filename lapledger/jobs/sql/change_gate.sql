WITH incoming AS (
    SELECT series_id, is_new, changed_columns FROM (${compared_results}) JOIN (${races_since_mark}) USING (weekend_id)
)
SELECT series_id, mark, count(is_new) AS incoming_rows, count(*) FILTER (is_new) AS new_rows,
    count(*) FILTER (NOT is_new AND changed_columns <> '') AS changed_rows, new_rows + changed_rows > 0 AS proceed
FROM (${load_marks}) LEFT JOIN incoming USING (series_id)
GROUP BY series_id, mark
