WITH copies AS (
    SELECT event_type, uid, item_id, ms, count(*) FILTER (archived) AS x, count(*) FILTER (NOT archived) AS y
    FROM (
        SELECT event_type, uid, item_id, ms, true AS archived FROM {{archived_events}}
        UNION ALL
        SELECT event_type, uid, item_id, timestamp, false FROM shop_visits
    )
    WHERE event_type IN ('view', 'buy')
    GROUP BY ALL
)
SELECT event_type, epoch_ms(ms)::DATE AS day,
       sum(least(x, y))::BIGINT AS matched,
       sum(x - least(x, y))::BIGINT AS only_archive,
       sum(y - least(x, y))::BIGINT AS only_index
FROM copies
GROUP BY ALL
