-- Each pit entry that is followed by an exit on the next lap.
SELECT DISTINCT entering.weekend_id, entering.driver_number, entering.lap_number,
    leaving.pit_out_us - entering.pit_in_us AS pit_duration,
    leaving.compound AS new_compound, leaving.fresh_tyre AS fresh_set
FROM laps entering JOIN laps leaving USING (weekend_id, session_code, driver_number)
WHERE session_code = 'R' AND leaving.lap_number = entering.lap_number + 1 AND leaving.pit_out_us > entering.pit_in_us
