WITH versions AS (
    SELECT * FROM (SELECT DISTINCT * FROM session_results WHERE session_code = 'R')
    WINDOW car AS (PARTITION BY weekend_id, driver_number ORDER BY fetched_at)
    QUALIFY row_number() OVER car = 1
        OR finish_position IS DISTINCT FROM lag(finish_position) OVER car
        OR status_text IS DISTINCT FROM lag(status_text) OVER car
        OR points IS DISTINCT FROM lag(points) OVER car
)
SELECT weekend_id, driver_number, (row_number() OVER car)::INT AS version_no, finish_position, status_text, points,
    fetched_at AS valid_from, lead(fetched_at) OVER car AS valid_to
FROM versions
WINDOW car AS (PARTITION BY weekend_id, driver_number ORDER BY fetched_at)
