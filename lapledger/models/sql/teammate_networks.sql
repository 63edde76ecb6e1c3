WITH RECURSIVE seats AS (
    SELECT * FROM (${race_entries}) WHERE driver_ref <> ''
), mates AS (
    SELECT DISTINCT own.driver_ref, other.driver_ref AS mate
    FROM seats own JOIN seats other USING (weekend_id, team_ref)
    WHERE team_ref <> '' AND own.driver_ref <> other.driver_ref
), reach AS (
    SELECT driver_ref, driver_ref AS reached FROM seats
    UNION
    SELECT reach.driver_ref, mate FROM reach JOIN mates ON mates.driver_ref = reached
)
SELECT driver_ref, (SELECT count(*) FROM mates WHERE mates.driver_ref = reach.driver_ref) AS teammates,
    min(reached) AS network_ref, count(*) AS network_size
FROM reach
GROUP BY driver_ref
