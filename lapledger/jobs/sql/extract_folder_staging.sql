WITH records AS (
    SELECT *, season_year BETWEEN 2018 AND 2022 AS in_full,
        CASE session_code WHEN 'Q' THEN in_full ELSE weekend_id IN (SELECT weekend_id FROM (${races_since_mark})) END
            AS in_incremental
    FROM (${samples_on_laps}) JOIN race_schedule USING (weekend_id)
    SEMI JOIN weather_samples USING (weekend_id, session_code)
    WHERE race_round > 0 AND session_code IN ('Q', 'R')
)
SELECT weekend_id,
    CASE session_code WHEN 'Q' THEN 'QualifyingTelem' ELSE 'RaceTelem' END AS table_name,
    CASE WHEN in_incremental THEN 'Incremental' ELSE 'Full' END AS load_type,
    CASE WHEN regexp_full_match(event_name, ${blank_pattern}) THEN '0' ELSE event_name END AS race_name,
    count(*) AS row_count,
    count(DISTINCT (driver_number, lap_number)) AS laps,
    avg(speed) FILTER (isfinite(speed)) AS mean_speed
FROM records
WHERE in_full OR in_incremental
GROUP BY ALL
