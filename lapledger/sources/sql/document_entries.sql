-- Every entry of every good document, with the fields of its race.
WITH lists AS (
    SELECT * EXCLUDE (race), json_extract(json_extract(race, entry_list), '$[*]') AS entries FROM (${document_races})
), entries AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS entry_in_race
    FROM lists
), texts AS (
    SELECT * EXCLUDE (entry),
        row_number() OVER (PARTITION BY endpoint, doc_id ORDER BY race_no, entry_in_race)::INT AS entry_no,
        entry ->> 'number' AS driver_number,
        entry ->> 'position' AS position_text,
        entry ->> 'grid' AS grid_text,
        entry ->> 'points' AS points_text,
        entry ->> 'status' AS status,
        coalesce(entry ->> '$.FastestLap.Time.time', '0.0') AS fastest_lap,
        entry ->> 'Q1' AS q1,
        entry ->> 'Q2' AS q2,
        entry ->> 'Q3' AS q3,
        entry ->> '$.Driver.driverId' AS driver_ref,
        entry ->> '$.Driver.permanentNumber' AS permanent_text,
        entry ->> '$.Driver.code' AS driver_code,
        entry ->> '$.Driver.givenName' AS forename,
        entry ->> '$.Driver.familyName' AS surname,
        entry ->> '$.Driver.nationality' AS driver_nationality,
        entry ->> '$.Driver.dateOfBirth' AS birth_text,
        entry ->> '$.Constructor.constructorId' AS team_ref,
        entry ->> '$.Constructor.name' AS team_name,
        entry ->> '$.Constructor.nationality' AS team_nationality
    FROM entries
)
SELECT *,
    try_cast(regexp_extract(position_text, '^[0-9]{1,9}$') AS INT) AS place,
    try_cast(regexp_extract(grid_text, '^[0-9]{1,9}$') AS INT) AS grid,
    try_cast(regexp_extract(permanent_text, '^[0-9]{1,9}$') AS INT) AS permanent_number,
    try_cast(regexp_extract(points_text, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS points,
    coalesce(q1, '0') AS q1_time,
    CASE WHEN q1 IS NULL OR q2 IS NULL THEN '0' ELSE q2 END AS q2_time,
    CASE WHEN q1 IS NULL OR q2 IS NULL OR q3 IS NULL THEN '0' ELSE q3 END AS q3_time
FROM texts
