WITH steps AS (
    SELECT uid, ms, domain, coalesce(ms - lag(ms) OVER (PARTITION BY uid ORDER BY ms) > 1800000, true) AS opens
    FROM {{log_visits}}
    WHERE uid IS NOT NULL AND ms IS NOT NULL AND domain IS NOT NULL
)
SELECT uid, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS visits, count(DISTINCT domain) AS domains,
       first(domain ORDER BY ms, domain) AS entry_domain
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY uid ORDER BY ms) AS number FROM steps)
GROUP BY uid, number
