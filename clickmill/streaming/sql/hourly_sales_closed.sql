WITH accepted AS (
    FROM {{parsed_messages}} WHERE appended_us - ms * 1000 BETWEEN 0 AND 7200000000
)
SELECT floor(ms / 3600000)::BIGINT * 3600 AS hour_ts,
       coalesce(sum(price) FILTER (event_type = 'buy'), 0)::BIGINT AS revenue,
       count(uid) AS visitors,
       count(*) FILTER (event_type = 'buy') AS purchases
FROM accepted
GROUP BY hour_ts
HAVING (hour_ts + 3600 + 7200) * 1000 <= (SELECT max(ms) FROM accepted)
