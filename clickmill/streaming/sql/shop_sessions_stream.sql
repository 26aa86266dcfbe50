WITH steps AS (
    SELECT uid, ms, event_type, coalesce(ms - lag(ms) OVER (PARTITION BY uid ORDER BY ms) > 1800000, true) AS opens
    FROM {{parsed_messages}}
    WHERE uid IS NOT NULL AND ms IS NOT NULL
)
SELECT uid, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS events, count(*) FILTER (event_type = 'buy') AS purchases
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY uid ORDER BY ms) AS number FROM steps)
GROUP BY uid, number
