WITH late AS (
    SELECT weekend_id, series_id, season_year
    FROM race_schedule JOIN (${load_marks}) USING (series_id)
    WHERE race_round > 0 AND event_date <= mark AND weekend_id NOT IN (SELECT weekend_id FROM stored_results)
), loaded AS (
    SELECT series_id, season_year, driver_ref, endpoint, CASE WHEN endpoint = 'results' THEN points END AS points
    FROM (${last_document_entries}) JOIN late USING (weekend_id)
), stored AS (
    SELECT series_id, season_year, driver_ref, 'stored', points
    FROM (SELECT DISTINCT * FROM stored_results) JOIN race_schedule USING (weekend_id)
    SEMI JOIN loaded USING (series_id, season_year)
), totals AS (
    SELECT series_id, season_year, driver_ref,
        count(*) FILTER (endpoint = 'results') AS added_results,
        count(*) FILTER (endpoint = 'qualifying') AS added_qualifying,
        round(sum(CASE WHEN isfinite(points) THEN points ELSE 0 END), 2) AS points
    FROM (FROM loaded UNION ALL FROM stored)
    WHERE driver_ref <> ''
    GROUP BY series_id, season_year, driver_ref
)
SELECT *, rank() OVER (PARTITION BY series_id, season_year ORDER BY points DESC)::INT AS standing FROM totals
