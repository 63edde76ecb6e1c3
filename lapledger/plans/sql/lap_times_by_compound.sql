-- All lap times of each group whose quantiles are estimated.
WITH clean AS (
    SELECT venue, lap_time_us, upper(trim(compound, ' ')) AS spelled,
        CASE WHEN spelled IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') THEN spelled ELSE 'UNKNOWN' END AS tyre
    FROM (SELECT DISTINCT * FROM laps) JOIN race_schedule USING (weekend_id)
    WHERE session_code = 'R' AND race_round > 0 AND venue IS NOT NULL AND is_accurate AND lap_time_us > 0
)
SELECT venue, coalesce(tyre, 'ALL') AS compound, list(lap_time_us) AS lap_times
FROM clean
GROUP BY venue, ROLLUP (tyre)
