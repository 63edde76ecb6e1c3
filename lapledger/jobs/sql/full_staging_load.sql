WITH newest AS (
    SELECT * FROM (${named_files})
    WHERE folder = 'FullProcessed' AND table_name IN ('Season', 'Qualifying', 'Results', 'RaceTelem', 'QualifyingTelem')
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY series_id, table_name)
), records AS (
    SELECT file_id, line_no, cells, cells['season_year'] AS season, cells['race_name'] AS race FROM (${staged_records})
)
SELECT series_id, table_name, extract_date, count(cells) AS rows_loaded, count(line_no) - count(cells) AS rows_rejected,
    count(DISTINCT (season, race)) FILTER (season IS NOT NULL AND race IS NOT NULL) AS races
FROM newest LEFT JOIN records USING (file_id)
GROUP BY series_id, table_name, extract_date
