-- Every record of every dated file. cells maps header names to non-empty text, and is null for a
-- record whose field count differs from the header's.
WITH lines AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (${named_files})
    WHERE table_name IS NOT NULL
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM lines
), fitted AS (
    SELECT record.*, header.fields AS names, len(record.fields) = len(header.fields) AS fits
    FROM split record JOIN split header ON header.file_id = record.file_id AND header.line_no = 1
    WHERE record.line_no > 1
)
SELECT * EXCLUDE (fields, names, fits), CASE WHEN fits THEN map(names, list_resize(fields, len(names))) END AS cells
FROM fitted
