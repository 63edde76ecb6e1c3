-- The slope is taken from the differences between laps, which keeps it exact in integers.
WITH stint_laps AS (
    SELECT DISTINCT *, upper(trim(compound, ' ')) AS spelled,
        is_accurate AND lap_time_us > 0 AND tyre_life IS NOT NULL AS clean
    FROM laps
    WHERE session_code = 'R' AND stint IS NOT NULL
), slopes AS (
    SELECT weekend_id, driver_number, stint,
        sum((a.tyre_life - b.tyre_life)::HUGEINT * (a.lap_time_us - b.lap_time_us))
            / sum((a.tyre_life - b.tyre_life) ** 2) AS slope
    FROM stint_laps a JOIN stint_laps b USING (weekend_id, driver_number, stint)
    WHERE a.clean AND b.clean AND a.tyre_life > b.tyre_life
    GROUP BY weekend_id, driver_number, stint
)
SELECT weekend_id, driver_number, stint,
    arg_min(spelled, lap_number) FILTER (spelled IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')) AS compound,
    min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS lap_count,
    count(*) FILTER (clean) AS clean_laps, avg(lap_time_us) FILTER (clean) AS mean_lap_us,
    round(slope::DECIMAL(30, 9), 3)::DOUBLE AS wear_us_per_lap
FROM stint_laps LEFT JOIN slopes USING (weekend_id, driver_number, stint)
GROUP BY weekend_id, driver_number, stint, slope
