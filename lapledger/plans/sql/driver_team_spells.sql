WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, driver_ref ORDER BY season_year, race_round, weekend_id, driver_number
    ) AS n
    FROM (${race_entries})
    WHERE driver_ref <> '' AND team_ref <> ''
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY series_id, driver_ref, team_ref ORDER BY n) AS island FROM numbered
)
SELECT series_id, driver_ref,
    row_number() OVER (PARTITION BY series_id, driver_ref ORDER BY min(n))::INT AS spell_no, team_ref,
    arg_min(season_year, n) AS from_season, arg_min(race_round, n) AS from_round,
    arg_max(season_year, n) AS to_season, arg_max(race_round, n) AS to_round, count(*) AS entries,
    max(n) = max(max(n)) OVER (PARTITION BY series_id, driver_ref) AS is_latest
FROM islands
GROUP BY series_id, driver_ref, team_ref, island
