SELECT series_id, season_year, driver_ref, count(*) AS entries, round(sum(scored), 2) AS points,
    rank() OVER (PARTITION BY series_id, season_year ORDER BY round(sum(scored), 2) DESC)::INT AS standing
FROM (${race_entries})
WHERE driver_ref <> ''
GROUP BY series_id, season_year, driver_ref
