-- Every document with its races, or with the reason why it has none. is_current marks the last one
-- of each round that holds a race.
WITH documents AS (
    SELECT 'results' AS endpoint, 'Results' AS entry_list, * FROM result_docs
    UNION ALL
    SELECT 'qualifying', 'QualifyingResults', * FROM qualifying_docs
), parsed AS (
    SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS content FROM documents
), judged AS (
    SELECT *, json_extract(content, '$.MRData.RaceTable.Races[*]') AS races,
        CASE WHEN http_status IS NULL THEN 'no_response'
             WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
             WHEN body IS NULL OR regexp_full_match(body, ${blank_pattern}) THEN 'empty_body'
             WHEN NOT json_valid(body) THEN 'malformed'
             WHEN json_type(content, '$.MRData.RaceTable.Races') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
        END AS reason
    FROM parsed
), usable AS (
    SELECT *, reason IS NULL AND len(races) > 0 AS has_race FROM judged
)
SELECT *, has_race AND row_number() OVER (
    PARTITION BY endpoint, series_id, season_year, race_round, has_race ORDER BY fetched_at DESC, doc_id DESC
) = 1 AS is_current
FROM usable
