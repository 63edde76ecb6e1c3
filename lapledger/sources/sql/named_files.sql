-- Every staged file with its non-empty lines, and the table and date that its name states.
SELECT *, CASE WHEN extract_date IS NOT NULL THEN left(file_name, -15) END AS table_name
FROM (
    SELECT * EXCLUDE (file_text),
        try_cast(regexp_extract(file_name, '(?s)^.+-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS DATE) AS extract_date,
        list_filter(string_split_regex(file_text, '\r?\n'), lambda line: line <> '') AS lines
    FROM staged_files
)
