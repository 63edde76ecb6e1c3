WITH counts AS (
    SELECT endpoint, doc_id, count(*)::INT AS found FROM (${document_entries}) GROUP BY endpoint, doc_id
), pages AS (
    SELECT endpoint, doc_id, coalesce(found, 0) AS entries,
        coalesce(try_cast(regexp_extract(content ->> '$.MRData.limit', '^[0-9]{1,9}$') AS INT), 1000) AS page_limit,
        try_cast(regexp_extract(content ->> '$.MRData.total', '^[0-9]{1,9}$') AS INT) AS announced
    FROM (${judged_documents}) LEFT JOIN counts USING (endpoint, doc_id)
    WHERE reason IS NULL
)
SELECT *, entries >= page_limit AS at_cap,
    CASE WHEN announced > entries THEN announced - entries ELSE 0 END AS missing_entries
FROM pages
WHERE entries >= page_limit OR announced > entries
