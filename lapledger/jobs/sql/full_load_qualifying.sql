SELECT * FROM (
    SELECT series_id, season_year, race_name, track_name, race_round, race_date AS quali_date, race_time AS quali_time,
        country, city, place AS quali_pos, permanent_number AS car_no, driver_code AS driver_id,
        forename, surname, driver_nationality,
        try_cast(regexp_extract(birth_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS date_of_birth,
        team_name, team_nationality,
        coalesce(q1, '0:00.000') AS best_q1, coalesce(q2, '0:00.000') AS best_q2, coalesce(q3, '0:00.000') AS best_q3
    FROM (${document_entries})
    WHERE endpoint = 'qualifying' AND is_current AND season_year IN (2022, 2023) AND race_round > 0
)
WHERE COLUMNS(*) IS NOT NULL
