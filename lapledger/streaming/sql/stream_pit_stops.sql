SELECT * FROM (${completed_stops})
