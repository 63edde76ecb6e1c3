-- What the last fetch said of each car.
SELECT * FROM session_results
QUALIFY row_number() OVER (PARTITION BY weekend_id, session_code, driver_number ORDER BY fetched_at DESC) = 1
