SELECT buys.doc_id, views.doc_id AS view_doc_id, buys.timestamp - views.timestamp AS wait_ms
FROM (FROM shop_visits WHERE event_type = 'buy') AS buys
LEFT JOIN (FROM shop_visits WHERE event_type = 'view') AS views
  ON views.uid = buys.uid
 AND translate(lower(views.item_id), ' -', '__') = translate(lower(buys.item_id), ' -', '__')
 AND views.timestamp <= buys.timestamp
QUALIFY row_number() OVER (PARTITION BY buys.doc_id ORDER BY views.timestamp DESC, views.doc_id DESC) = 1
