-- The driver table after a full load, without surrogate keys.
WITH entries AS (
    SELECT *, row_number() OVER (ORDER BY season_year, race_round, doc_id, entry_no) AS n
    FROM (${document_entries})
    WHERE endpoint = 'qualifying' AND is_current AND driver_ref <> ''
)
SELECT driver_ref, arg_max(driver_code, n) AS driver_code, arg_max(permanent_text, n) AS car_no,
    arg_max(forename, n) AS forename, arg_max(surname, n) AS surname, arg_max(driver_nationality, n) AS nationality,
    arg_max(birth_text, n) AS date_of_birth, min(season_year) AS first_season, max(season_year) AS last_season
FROM entries
GROUP BY driver_ref
