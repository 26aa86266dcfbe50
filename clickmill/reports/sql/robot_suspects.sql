WITH rates AS (
    SELECT uid, ms, count(*) OVER (PARTITION BY uid ORDER BY ms RANGE 59999 PRECEDING) AS recent
    FROM {{log_visits}}
    WHERE uid IS NOT NULL AND ms IS NOT NULL
)
SELECT uid, max(recent) AS peak_visits, first(ms ORDER BY recent DESC, ms) AS peak_end_ms, count(*) AS visits,
       count(*) / (SELECT count(*) FROM rates) AS log_share
FROM rates
GROUP BY uid
HAVING peak_visits >= 20
