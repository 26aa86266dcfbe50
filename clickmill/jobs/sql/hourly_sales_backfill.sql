SELECT floor(min(ms) / 1000)::BIGINT AS start_ts,
       sum(CASE WHEN event_type = 'buy' THEN price ELSE 0 END)::BIGINT AS revenue,
       count(uid) AS visitors,
       count(*) FILTER (event_type = 'buy') AS purchases,
       start_ts + 3600 AS end_ts,
       CASE WHEN purchases > 0 THEN revenue / purchases ELSE 0 END AS aov
FROM {{archived_events}}
WHERE ms IS NOT NULL
GROUP BY floor(ms / 3600000)
