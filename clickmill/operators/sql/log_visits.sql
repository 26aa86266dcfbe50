-- Every log row with its numeric time and its domains.
SELECT *, TRY_CAST(regexp_extract(ts, '^([+-]?\d+)(\.\d+)?$', 1) AS BIGINT) AS ms
FROM visit_log
LEFT JOIN {{url_domains}} USING (url)
