WITH incoming AS (
    SELECT weekend_id, driver_number, driver_ref,
        try_cast(regexp_extract(points_text, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') AS DOUBLE)
            AS points,
        entry_no
    FROM (${document_entries}) JOIN (${races_since_mark}) USING (series_id, season_year, race_round)
    WHERE endpoint = 'results' AND is_current AND driver_number IS NOT NULL
), staged AS (
    SELECT *, CASE WHEN isfinite(points) THEN points ELSE 0 END AS scored
    FROM (FROM incoming UNION ALL SELECT weekend_id, driver_number, driver_ref, points, 0 FROM stored_results)
    QUALIFY row_number() OVER (PARTITION BY weekend_id, driver_number ORDER BY entry_no DESC) = 1
)
SELECT series_id, season_year, driver_ref, count(*) AS entries, round(sum(scored), 2) AS points,
    rank() OVER (PARTITION BY series_id, season_year ORDER BY round(sum(scored), 2) DESC)::INT AS standing
FROM staged JOIN race_schedule USING (weekend_id)
WHERE driver_ref <> ''
GROUP BY series_id, season_year, driver_ref
