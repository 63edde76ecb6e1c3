WITH cars AS (
    SELECT *, (season_year, race_round, weekend_id, driver_number) AS seen FROM (${race_entries})
), documented AS (
    SELECT series_id, season_year, race_round,
        arg_min(track_name, race_no) AS track_name,
        arg_min(race_date, race_no) AS race_date,
        arg_min(race_time, race_no) AS race_time
    FROM (${document_races})
    WHERE endpoint = 'results' AND is_current
    GROUP BY ALL
), drivers AS (
    SELECT driver_ref,
        arg_max(first_name, seen) FILTER (NOT regexp_full_match(first_name, ${blank_pattern})) AS forename,
        arg_max(last_name, seen) FILTER (NOT regexp_full_match(last_name, ${blank_pattern})) AS surname
    FROM cars WHERE driver_ref <> '' GROUP BY driver_ref
), teams AS (
    SELECT team_ref, arg_max(team_name, seen) FILTER (NOT regexp_full_match(team_name, ${blank_pattern})) AS name
    FROM cars WHERE team_ref <> '' GROUP BY team_ref
)
SELECT weekend_id, driver_number, track_name, coalesce(race_date, event_date) AS race_date, race_time,
    forename, surname, name AS team_name, points
FROM cars
LEFT JOIN documented USING (series_id, season_year, race_round)
LEFT JOIN drivers USING (driver_ref)
LEFT JOIN teams USING (team_ref)
