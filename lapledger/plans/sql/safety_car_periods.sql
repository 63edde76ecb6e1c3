WITH neutralised AS (
    SELECT weekend_id, lap_number, count(*) AS cars, count(pit_in_us) AS pit_entries
    FROM (SELECT DISTINCT * FROM laps WHERE session_code = 'R')
    GROUP BY weekend_id, lap_number
    HAVING count(*) FILTER (track_status LIKE '%4%') > count(*) / 2
), starts AS (
    SELECT weekend_id, lap_number AS first_lap FROM neutralised
    EXCEPT SELECT weekend_id, lap_number + 1 FROM neutralised
)
SELECT lap.weekend_id, first_lap, max(lap_number) AS last_lap, max(cars) AS cars,
    sum(pit_entries)::BIGINT AS pit_entries
FROM neutralised lap ASOF JOIN starts ON starts.weekend_id = lap.weekend_id AND lap_number >= first_lap
GROUP BY lap.weekend_id, first_lap
