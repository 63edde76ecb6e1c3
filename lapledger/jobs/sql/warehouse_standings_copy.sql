SELECT series_id, season_year, race_date, count(*) AS drivers, round(sum(cumulative_points), 2) AS total_points,
    max(cumulative_points) AS leader_points, count(*) FILTER (standing = 1) AS leaders
FROM (${driver_standings_by_race})
GROUP BY series_id, season_year, race_date
