-- The links between races and teams, without surrogate keys.
SELECT weekend_id, team_ref, series_id, season_year, race_round, count(*) AS cars
FROM (${race_entries})
WHERE team_ref <> ''
GROUP BY ALL
