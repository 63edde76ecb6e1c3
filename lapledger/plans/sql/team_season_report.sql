WITH entries AS (
    SELECT *, regexp_full_match(finish_position, ' *R *') AS retired FROM (${race_entries}) WHERE team_ref <> ''
), causes AS (
    SELECT series_id, season_year, team_ref, status_text AS top_cause
    FROM entries
    WHERE retired AND NOT regexp_full_match(status_text, ${blank_pattern})
    GROUP BY series_id, season_year, team_ref, status_text
    QUALIFY row_number() OVER (PARTITION BY series_id, season_year, team_ref ORDER BY count(*) DESC, status_text) = 1
)
SELECT series_id, season_year, team_ref, count(*) AS entries, count(place) AS classified,
    avg(grid_position - place) FILTER (isfinite(grid_position) AND grid_position > 0) AS mean_pos_change,
    count(*) FILTER (retired) AS retirements, top_cause
FROM entries LEFT JOIN causes USING (series_id, season_year, team_ref)
GROUP BY series_id, season_year, team_ref, top_cause
