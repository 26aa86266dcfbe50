WITH stored AS (
    FROM event_archive WHERE event_type IN ('view', 'buy')
), inserted AS (
    SELECT DISTINCT sent.*
    FROM {{archive_events}} AS sent
    ANTI JOIN stored
      ON [sent.event_type, sent.category, sent.item_id, sent.item_price, sent.timestamp, sent.uid] IS NOT DISTINCT FROM
         [stored.event_type, stored.category, stored.item_id, stored.item_price, stored.timestamp, stored.uid]
)
SELECT event_type, date, count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_after
FROM (SELECT event_type, date, true AS was_stored FROM stored UNION ALL SELECT event_type, date, false FROM inserted)
GROUP BY ALL
