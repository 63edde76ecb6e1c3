-- Each car number's last entry in the current document of its round, for every scheduled weekend of that round.
SELECT endpoint, weekend_id, driver_number, driver_ref, team_ref, points
FROM (${document_entries}) JOIN race_schedule USING (series_id, season_year, race_round)
WHERE is_current AND driver_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, weekend_id, driver_number ORDER BY entry_no DESC) = 1
