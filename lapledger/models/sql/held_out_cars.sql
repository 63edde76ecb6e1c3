-- The cars whose podium chances are predicted.
SELECT weekend_id, driver_number, grid_position, (place BETWEEN 1 AND 3) IS TRUE AS podium
FROM (${race_entries})
WHERE season_year >= 2023
