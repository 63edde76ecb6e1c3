-- Every race of every good document.
SELECT endpoint, entry_list, is_current, doc_id, fetched_at, series_id, season_year, race_round, race_no, race,
    race ->> 'raceName' AS race_name,
    race ->> 'date' AS date_text,
    try_cast(regexp_extract(race ->> 'date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS race_date,
    replace(race ->> 'time', 'Z', '') AS race_time,
    race ->> '$.Circuit.circuitName' AS track_name,
    race ->> '$.Circuit.Location.country' AS country,
    race ->> '$.Circuit.Location.locality' AS city
FROM (
    SELECT * EXCLUDE (body, content, races), unnest(races) AS race, generate_subscripts(races, 1)::INT AS race_no
    FROM (${judged_documents})
    WHERE reason IS NULL
)
