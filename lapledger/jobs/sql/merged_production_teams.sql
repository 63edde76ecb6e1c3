-- The team table after a load up to the marks and a merge of the rest, without surrogate keys.
WITH entries AS (
    SELECT team_ref, {'name': team_name, 'nationality': team_nationality} AS team, fetched_at::DATE <= mark AS is_early,
        row_number() OVER (ORDER BY season_year, race_round, fetched_at, doc_id, entry_no) AS n
    FROM (${document_entries}) LEFT JOIN (${load_marks}) USING (series_id)
    WHERE endpoint = 'qualifying' AND team_ref <> ''
), teams AS (
    SELECT team_ref, arg_max(team, n) AS merged, arg_max(team, n) FILTER (is_early) AS early
    FROM entries
    GROUP BY team_ref
)
SELECT team_ref, merged.name AS team_name, merged.nationality AS team_nationality,
    CASE WHEN early IS NULL THEN 'inserted'
         WHEN early IS DISTINCT FROM merged THEN 'updated'
         ELSE 'kept'
    END AS change_kind
FROM teams
