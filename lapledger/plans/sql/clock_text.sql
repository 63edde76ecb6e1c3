/* Shows a duration as published. */ lambda us: CASE
    WHEN us >= 3600000000 THEN (us // 3600000000) || strftime(make_timestamp(us), ':%M:%S.%f')
    WHEN us >= 0 THEN strftime(make_timestamp(us), '%M:%S.%f')
    ELSE '0'
END
