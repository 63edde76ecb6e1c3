/* Marks blank text as published. */ lambda text:
    CASE WHEN regexp_full_match(text, ${blank_pattern}) THEN '0' ELSE text END
