WITH timed AS (
    SELECT *, make_timestamp(appended_us)::DATE AS arrived, floor(ms / 3600000) AS hour
    FROM {{parsed_messages}}
    WHERE ms IS NOT NULL
)
SELECT batch_day,
       floor(min(ms) / 1000)::BIGINT AS start_ts,
       sum(CASE WHEN event_type = 'buy' THEN price ELSE 0 END)::BIGINT AS revenue,
       count(uid) AS visitors,
       count(*) FILTER (event_type = 'buy') AS purchases,
       start_ts + 3600 AS end_ts,
       CASE WHEN purchases > 0 THEN revenue / purchases ELSE 0 END AS aov
FROM (SELECT DISTINCT hour, arrived AS batch_day FROM timed) AS touched
JOIN timed ON timed.hour = touched.hour AND arrived <= batch_day
GROUP BY batch_day, touched.hour
