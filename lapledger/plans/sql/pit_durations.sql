WITH race_laps AS (SELECT DISTINCT * FROM laps WHERE session_code = 'R')
SELECT entering.weekend_id, entering.driver_number, entering.lap_number,
    row_number() OVER (
        PARTITION BY entering.weekend_id, entering.driver_number ORDER BY entering.lap_number
    )::INT AS stop_no,
    entering.pit_in_us AS time_in, leaving.pit_out_us AS time_out,
    CASE WHEN time_out > time_in THEN time_out - time_in END AS pit_duration,
    entering.compound AS old_compound, leaving.compound AS new_compound
FROM race_laps entering LEFT JOIN race_laps leaving
    ON leaving.weekend_id = entering.weekend_id AND leaving.driver_number = entering.driver_number
    AND leaving.lap_number = entering.lap_number + 1
WHERE entering.pit_in_us IS NOT NULL
