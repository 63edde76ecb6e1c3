WITH first_fetches AS (
    SELECT *, CASE WHEN isfinite(points) THEN points ELSE 0 END AS scored
    FROM session_results JOIN race_schedule USING (weekend_id)
    WHERE session_code = 'R' AND race_round > 0
    QUALIFY row_number() OVER (PARTITION BY weekend_id, driver_number ORDER BY fetched_at) = 1
), provisional AS (
    SELECT series_id, season_year, driver_ref, round(sum(scored), 2) AS provisional_points,
        rank() OVER (PARTITION BY series_id, season_year ORDER BY provisional_points DESC)::INT AS provisional_standing
    FROM first_fetches
    WHERE driver_ref <> ''
    GROUP BY series_id, season_year, driver_ref
)
SELECT series_id, season_year, driver_ref, provisional_points, provisional_standing, points, standing
FROM provisional FULL JOIN (${driver_championship}) USING (series_id, season_year, driver_ref)
WHERE provisional_points IS DISTINCT FROM points OR provisional_standing IS DISTINCT FROM standing
