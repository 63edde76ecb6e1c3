WITH timed AS (
    SELECT *, list_transform([q1, q2, q3], lambda text:
        CASE WHEN regexp_full_match(text, '[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}')
             THEN nullif(text[:-8]::BIGINT * 60000 + text[-6:-5]::BIGINT * 1000 + text[-3:]::BIGINT, 0) END
    ) AS ms
    FROM (${document_entries})
    WHERE endpoint = 'qualifying' AND is_current
)
SELECT series_id, season_year, race_round, entry_no, driver_ref,
    ms[1] AS q1_ms, ms[2] AS q2_ms, ms[3] AS q3_ms, list_min(ms) AS best_ms,
    CASE WHEN ms[3] > 0 THEN 3 WHEN ms[2] > 0 THEN 2 WHEN ms[1] > 0 THEN 1 END AS last_segment,
    list_min(ms) - min(list_min(ms)) OVER (PARTITION BY doc_id) AS gap_ms
FROM timed
