SELECT doc_id, count(ms) AS visits, max(ms) AS last_visit_ms
FROM shop_visits AS buys
LEFT JOIN (SELECT uid, unnest(visits).timestamp AS ms FROM weblogs) AS browsed
  ON browsed.uid = buys.uid AND ms >= timestamp - 86400000 AND ms < timestamp
WHERE event_type = 'buy' AND buys.uid IS NOT NULL AND timestamp IS NOT NULL
GROUP BY doc_id
