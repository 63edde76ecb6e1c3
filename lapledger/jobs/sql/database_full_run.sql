WITH table_rows AS (
    SELECT series_id, season_year, 'Season' AS table_name
    FROM (${document_races}) WHERE endpoint = 'results' AND is_current AND race_round > 0
    UNION ALL SELECT series_id, season_year, 'Qualifying'
    FROM (${document_entries}) WHERE endpoint = 'qualifying' AND is_current AND race_round > 0
    UNION ALL SELECT series_id, season_year, 'Results' FROM (${race_entries})
    UNION ALL SELECT series_id, season_year, 'RaceTeam' FROM (${race_team_links})
    UNION ALL SELECT series_id, season_year, 'DriverStandings' FROM (${driver_standings_by_race})
    UNION ALL SELECT series_id, season_year, 'ConstructorStandings' FROM (${constructor_standings_by_race})
)
SELECT series_id, season_year, table_name, count(*) AS row_count
FROM table_rows
WHERE season_year IN (2022, 2023)
GROUP BY series_id, season_year, table_name
