SELECT CASE WHEN late_ms < 0 THEN 'ahead'
            WHEN late_ms <= 60000 THEN 'up to 1 minute'
            WHEN late_ms <= 900000 THEN 'up to 15 minutes'
            WHEN late_ms <= 7200000 THEN 'up to 2 hours'
            WHEN late_ms <= 86400000 THEN 'up to 1 day'
            ELSE 'longer' END AS delay,
       count(*) AS events,
       count(*) FILTER (event_type = 'buy') AS purchases,
       coalesce(sum(price) FILTER (event_type = 'buy'), 0)::BIGINT AS revenue
FROM (SELECT *, floor(appended_us / 1000) - ms AS late_ms FROM {{parsed_messages}})
WHERE ms IS NOT NULL
GROUP BY delay
