WITH documents AS (
    SELECT series_id, season_year, race_round,
        bool_or(endpoint = 'results') AS has_results, bool_or(endpoint = 'qualifying') AS has_qualifying
    FROM (${judged_documents})
    WHERE has_race
    GROUP BY series_id, season_year, race_round
), flagged AS (
    SELECT weekend_id, series_id, season_year, race_round,
        has_results IS NOT TRUE AS no_results_doc,
        has_qualifying IS NOT TRUE AS no_qualifying_doc,
        weekend_id NOT IN (SELECT weekend_id FROM session_results WHERE session_code = 'R') AS no_session_results,
        weekend_id NOT IN (SELECT weekend_id FROM stored_results) AND (event_date <= mark) IS TRUE AS behind_mark
    FROM race_schedule
    LEFT JOIN documents USING (series_id, season_year, race_round)
    LEFT JOIN (${load_marks}) USING (series_id)
    WHERE race_round > 0
)
SELECT * FROM flagged WHERE no_results_doc OR no_qualifying_doc OR no_session_results OR behind_mark
