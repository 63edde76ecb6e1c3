-- All speeds of each group whose quantiles are estimated.
SELECT coalesce(venue, 'UNKNOWN') AS venue, season_year, session_code, list(speed) AS speeds
FROM (SELECT DISTINCT * FROM car_samples) JOIN race_schedule USING (weekend_id)
WHERE race_round > 0 AND speed > 0 AND speed <= 400
GROUP BY ALL
