SELECT file_id, series_id, folder, table_name, extract_date,
    coalesce(len(string_split(regexp_replace(lines[1], '"[^"]*"', '', 'g'), ',')), 0)::INT AS column_count,
    greatest(len(lines) - 1, 0) AS record_count,
    count(*) OVER (PARTITION BY series_id, folder) AS folder_files
FROM (${named_files})
WHERE NOT contains(file_name, 'DS_Store')
