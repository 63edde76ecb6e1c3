WITH plans AS (
    SELECT series_id, mark, CASE WHEN mark IS NULL THEN 'Full' ELSE next_load_type END AS load_type
    FROM (${load_plan})
    WHERE series_id IN (SELECT series_id FROM race_schedule)
), extracted AS (
    SELECT series_id, weekend_id, driver_number
    FROM (${race_entries}) JOIN plans USING (series_id)
    WHERE CASE load_type WHEN 'Full' THEN season_year IN (2022, 2023)
                         ELSE season_year = year(mark) AND event_date > mark END
), staged AS (
    SELECT * FROM extracted
    UNION
    SELECT series_id, weekend_id, driver_number
    FROM stored_results JOIN race_schedule USING (weekend_id) JOIN plans USING (series_id)
    WHERE load_type = 'Incremental'
)
SELECT series_id, load_type,
    (SELECT count(*) FROM extracted WHERE series_id = plans.series_id) AS extracted_rows,
    (SELECT count(*) FROM staged WHERE series_id = plans.series_id) AS staged_rows,
    1 + (
        SELECT count(*) FROM load_history WHERE series_id = plans.series_id AND load_type = 'Incremental'
    ) AS history_lines
FROM plans
