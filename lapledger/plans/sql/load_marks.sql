-- The greatest extract date of each series that has one.
SELECT series_id, max(extract_date) AS mark FROM load_history WHERE extract_date IS NOT NULL GROUP BY series_id
