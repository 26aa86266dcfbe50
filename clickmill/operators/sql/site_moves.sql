-- A user's successive visits to different domains, at most 30 minutes apart.
SELECT uid, lag(domain) OVER in_order AS from_domain, domain AS to_domain
FROM {{log_visits}}
WHERE uid IS NOT NULL AND ms IS NOT NULL AND domain IS NOT NULL
WINDOW in_order AS (PARTITION BY uid ORDER BY ms, domain)
QUALIFY from_domain <> domain AND ms - lag(ms) OVER in_order <= 1800000
