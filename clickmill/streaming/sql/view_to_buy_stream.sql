WITH accepted AS (
    FROM {{parsed_messages}} WHERE appended_us - ms * 1000 BETWEEN 0 AND 7200000000
)
SELECT buys.msg_partition, buys.msg_offset, count(*) AS views, min(buys.ms - seen.ms) AS wait_ms
FROM accepted AS buys
JOIN accepted AS seen USING (uid, item_id)
WHERE buys.event_type = 'buy' AND seen.event_type = 'view' AND buys.ms - seen.ms BETWEEN 0 AND 3600000
GROUP BY ALL
