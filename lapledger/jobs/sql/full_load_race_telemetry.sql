SELECT * FROM (${race_telemetry}) WHERE season_year BETWEEN 2018 AND 2022
