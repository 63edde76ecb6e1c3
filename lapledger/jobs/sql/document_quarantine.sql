SELECT endpoint, doc_id, series_id, season_year, race_round, reason FROM (${judged_documents}) WHERE reason IS NOT NULL
