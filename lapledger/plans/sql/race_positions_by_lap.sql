WITH ends AS (
    SELECT DISTINCT weekend_id, driver_number, lap_number, lap_end_us
    FROM laps
    WHERE session_code = 'R' AND lap_end_us IS NOT NULL
), chart AS (
    SELECT own.weekend_id, own.driver_number, own.lap_number,
        (1 + count(ahead.lap_end_us))::INT AS running_position,
        coalesce(max(own.lap_end_us - ahead.lap_end_us), 0) AS gap_to_leader_us,
        min(own.lap_end_us - ahead.lap_end_us) AS gap_ahead_us
    FROM ends own LEFT JOIN ends ahead
        ON ahead.weekend_id = own.weekend_id AND ahead.lap_number = own.lap_number AND ahead.lap_end_us < own.lap_end_us
    GROUP BY own.weekend_id, own.driver_number, own.lap_number
)
SELECT chart.*, earlier.running_position - chart.running_position AS places_gained
FROM chart LEFT JOIN chart earlier
    ON earlier.weekend_id = chart.weekend_id AND earlier.driver_number = chart.driver_number
    AND earlier.lap_number = chart.lap_number - 1
