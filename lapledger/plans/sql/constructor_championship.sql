SELECT series_id, season_year, team_ref,
    count(DISTINCT weekend_id) AS races, count(*) FILTER (place = 1) AS wins, round(sum(scored), 2) AS points,
    rank() OVER (PARTITION BY series_id, season_year ORDER BY round(sum(scored), 2) DESC)::INT AS standing
FROM (${race_entries})
WHERE team_ref <> ''
GROUP BY series_id, season_year, team_ref
