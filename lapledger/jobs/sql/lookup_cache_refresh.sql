SELECT driver_ref, count(*) AS entries, count(*) FILTER (place = 1) AS wins,
    count(*) FILTER (place BETWEEN 1 AND 3) AS podiums, min(place) AS best_place, round(sum(scored), 2) AS points,
    count(DISTINCT series_id) AS series_count, min(event_date) AS first_race, max(event_date) AS last_race
FROM (${race_entries})
WHERE driver_ref <> ''
GROUP BY driver_ref
