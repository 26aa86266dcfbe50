SELECT event_type, category, item_id, item_price, timestamp, uid, date, date AS p_date
FROM {{parsed_messages}}
WHERE event_type IN ('view', 'buy')
