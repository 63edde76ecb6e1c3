-- The weekends that an incremental load takes.
SELECT * FROM race_schedule JOIN (${load_marks}) USING (series_id)
WHERE race_round > 0 AND season_year = year(mark) AND event_date > mark
