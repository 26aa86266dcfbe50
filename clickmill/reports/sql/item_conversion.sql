WITH actions AS (
    SELECT translate(lower(item_id), ' -', '__') AS item, uid, event_type, timestamp,
           min(timestamp) FILTER (event_type = 'view') OVER (PARTITION BY item, uid) AS first_view
    FROM shop_visits
    WHERE event_type IN ('view', 'buy') AND uid IS NOT NULL AND item_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT item,
       count(DISTINCT uid) FILTER (event_type = 'view') AS viewers,
       count(DISTINCT uid) FILTER (event_type = 'buy') AS buyers,
       count(DISTINCT uid) FILTER (event_type = 'buy' AND timestamp >= first_view) AS converted,
       CASE WHEN viewers > 0 THEN converted / viewers ELSE 0 END AS conversion
FROM actions
GROUP BY item
