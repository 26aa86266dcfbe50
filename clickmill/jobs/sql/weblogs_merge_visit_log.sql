WITH known AS (
    SELECT DISTINCT uid, ms, url FROM {{weblog_visits}}
), logged AS (
    SELECT uid, ms, url FROM {{log_visits}} EXCEPT FROM known
)
SELECT uid, count(*) AS visits, count(*) FILTER (is_new) AS added, min(ms) AS first_ms, max(ms) AS last_ms
FROM (SELECT *, false AS is_new FROM known UNION ALL SELECT *, true FROM logged)
WHERE uid IS NOT NULL AND ms IS NOT NULL AND url IS NOT NULL
GROUP BY uid
