WITH cars AS (
    SELECT weekend_id, session_code, driver_number FROM session_results
    UNION SELECT weekend_id, session_code, driver_number FROM laps
), cards AS (
    SELECT series_id, season_year, driver_number, [
        last(field_value ORDER BY fetched_at) FILTER (field_name = 'DriverId'),
        last(field_value ORDER BY fetched_at) FILTER (field_name = 'FullName'),
        last(field_value ORDER BY fetched_at) FILTER (field_name = 'TeamId')
    ] AS card
    FROM driver_cards
    GROUP BY series_id, season_year, driver_number
), candidates AS (
    SELECT weekend_id, session_code, driver_number, list_transform(
        [driver_ref, card[1], full_name, card[2], team_ref, card[3]],
        lambda text: CASE WHEN NOT regexp_full_match(text, ${blank_pattern}) THEN text END
    ) AS texts
    FROM cars
    LEFT JOIN (${latest_results}) USING (weekend_id, session_code, driver_number)
    LEFT JOIN race_schedule USING (weekend_id)
    LEFT JOIN cards USING (series_id, season_year, driver_number)
)
SELECT weekend_id, session_code, driver_number, coalesce(texts[1], texts[2]) AS driver_ref,
    coalesce(texts[3], texts[4]) AS driver_name, coalesce(texts[5], texts[6]) AS team_ref,
    concat_ws(',',
        CASE WHEN texts[1] IS NULL AND driver_ref IS NOT NULL THEN 'driver_ref' END,
        CASE WHEN texts[3] IS NULL AND driver_name IS NOT NULL THEN 'driver_name' END,
        CASE WHEN texts[5] IS NULL AND team_ref IS NOT NULL THEN 'team_ref' END
    ) AS from_card
FROM candidates
