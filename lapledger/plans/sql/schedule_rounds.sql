SELECT series_id, season_year,
    count(*) FILTER (race_round > 0) AS rounds,
    count(*) FILTER (race_round <= 0) AS tests,
    max(race_round) FILTER (race_round > 0) AS last_round,
    min(event_date) FILTER (race_round > 0) AS first_date,
    max(event_date) FILTER (race_round > 0) AS last_date,
    count(DISTINCT event_date) FILTER (race_round > 0) AS race_dates
FROM race_schedule
GROUP BY series_id, season_year
