WITH entries AS (
    SELECT * FROM (${race_entries}) WHERE team_ref <> '' AND event_date IS NOT NULL
), totals AS (
    SELECT series_id, season_year, race_date, team_ref,
        round(sum(CASE WHEN event_date = race_date THEN scored ELSE 0 END), 2) AS points,
        round(sum(CASE WHEN event_date <= race_date THEN scored ELSE 0 END), 2) AS cumulative_points
    FROM entries
    JOIN (SELECT DISTINCT series_id, season_year, event_date AS race_date FROM entries) USING (series_id, season_year)
    GROUP BY series_id, season_year, race_date, team_ref
)
SELECT *, rank() OVER (PARTITION BY series_id, season_year, race_date ORDER BY cumulative_points DESC)::INT AS standing
FROM totals
