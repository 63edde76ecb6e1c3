SELECT series_id, season_year, race_name, track_name, race_round, race_date, race_time, country, city,
    dense_rank() OVER (PARTITION BY series_id, season_year ORDER BY race_round)::INT AS race_ordinal
FROM (${document_races})
WHERE endpoint = 'results' AND is_current AND season_year IN (2022, 2023) AND race_round > 0
    AND COLUMNS(['race_name', 'track_name', 'race_date', 'race_time', 'country', 'city']) IS NOT NULL
