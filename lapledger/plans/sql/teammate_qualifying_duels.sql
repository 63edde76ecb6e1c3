WITH cars AS (
    SELECT * FROM (${latest_results}) WHERE session_code = 'Q' AND driver_ref <> '' AND team_ref <> ''
), duels AS (
    SELECT weekend_id, team_ref, a.driver_ref AS driver_a, b.driver_ref AS driver_b,
        CASE WHEN a.q3_us > 0 AND b.q3_us > 0 THEN a.q3_us - b.q3_us
             WHEN a.q2_us > 0 AND b.q2_us > 0 THEN a.q2_us - b.q2_us
             WHEN a.q1_us > 0 AND b.q1_us > 0 THEN a.q1_us - b.q1_us
        END AS gap
    FROM cars a JOIN cars b USING (weekend_id, team_ref)
    WHERE a.driver_ref < b.driver_ref
)
SELECT series_id, season_year, team_ref, driver_a, driver_b, count(*) AS duels,
    count(*) FILTER (gap < 0) AS wins_a, count(*) FILTER (gap > 0) AS wins_b, avg(gap) AS mean_gap_us
FROM duels JOIN race_schedule USING (weekend_id)
WHERE race_round > 0 AND gap IS NOT NULL
GROUP BY series_id, season_year, team_ref, driver_a, driver_b
