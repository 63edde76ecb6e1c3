WITH races AS (
    SELECT weekend_id, series_id, season_year, event_date, mark,
        CASE WHEN mark IS NULL THEN 'Full' ELSE next_load_type END AS load_type
    FROM race_schedule JOIN (${load_plan}) USING (series_id)
    WHERE race_round > 0
), offered AS (
    SELECT weekend_id, driver_number, driver_ref, team_ref, points, 'Full' AS load_type, 0 AS priority
    FROM (${race_entries}) WHERE season_year IN (2022, 2023)
    UNION ALL
    SELECT weekend_id, driver_number, driver_ref, team_ref, points, 'Incremental', 0 FROM stored_results
    UNION ALL
    SELECT weekend_id, driver_number, driver_ref, team_ref, points, 'Incremental', 1
    FROM (${last_document_entries}) JOIN races USING (weekend_id)
    WHERE endpoint = 'results' AND season_year = year(mark) AND event_date > mark
), staged AS (
    SELECT * FROM offered JOIN races USING (weekend_id, load_type)
    QUALIFY row_number() OVER (PARTITION BY weekend_id, driver_number ORDER BY priority DESC) = 1
), scores AS (
    SELECT * FROM (
        SELECT series_id, season_year, event_date, load_type, CASE WHEN isfinite(points) THEN points END AS scored,
            unnest(['drivers', 'constructors']) AS championship, unnest([driver_ref, team_ref]) AS entrant_ref
        FROM staged
    )
    WHERE entrant_ref <> '' AND event_date IS NOT NULL
), totals AS (
    SELECT series_id, season_year, championship, race_date, entrant_ref, load_type,
        round(coalesce(sum(scored) FILTER (event_date <= race_date), 0), 2) AS points
    FROM scores JOIN (SELECT DISTINCT series_id, season_year, championship, event_date AS race_date FROM scores)
        USING (series_id, season_year, championship)
    GROUP BY ALL
)
SELECT *,
    rank() OVER (PARTITION BY series_id, season_year, championship, race_date ORDER BY points DESC)::INT AS standing
FROM totals
