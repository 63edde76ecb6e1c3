WITH lines AS (
    SELECT *, regexp_replace(line_text, '^' || ${blank_pattern} || '|' || ${blank_pattern} || '$', '', 'g') AS text
    FROM load_history
), plans AS (
    SELECT series_id,
        CASE WHEN first(text ORDER BY line_no) <> '' THEN 'Incremental' ELSE 'Full' END AS next_load_type,
        count(*) FILTER (text <> '') AS loads,
        last(text ORDER BY line_no) FILTER (text <> '') AS last_load_type,
        coalesce(last(extract_date IS NULL ORDER BY line_no) FILTER (text <> ''), false) AS unfinished,
        max(extract_date) AS mark,
        year(max(extract_date))::INT AS mark_year
    FROM lines FULL JOIN (SELECT DISTINCT series_id FROM race_schedule) USING (series_id)
    GROUP BY series_id
)
SELECT *, (
    SELECT count(*) FROM race_schedule race
    WHERE race.series_id = plans.series_id AND race_round > 0 AND CASE next_load_type
        WHEN 'Full' THEN season_year IN (2022, 2023) ELSE season_year = mark_year AND event_date > mark END
) AS races_waiting
FROM plans
