WITH latest AS (
    SELECT *, CASE WHEN regexp_full_match(field_value, ${blank_pattern}) THEN '0' ELSE field_value END AS shown
    FROM driver_cards
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY series_id, season_year, driver_number, field_name)
)
SELECT series_id, season_year, driver_number,
    max(shown) FILTER (field_name = 'DriverId') AS driver_ref,
    max(shown) FILTER (field_name = 'Abbreviation') AS driver_identifier,
    max(shown) FILTER (field_name = 'FirstName') AS forename,
    max(shown) FILTER (field_name = 'LastName') AS surname,
    max(shown) FILTER (field_name = 'FullName') AS driver_name,
    max(shown) FILTER (field_name = 'TeamId') AS team_ref,
    max(shown) FILTER (field_name = 'TeamName') AS team_name
FROM latest
GROUP BY series_id, season_year, driver_number
