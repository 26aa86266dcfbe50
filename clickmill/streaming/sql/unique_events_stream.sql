SELECT DISTINCT event_type, category, item_id, item_price, timestamp, uid
FROM {{parsed_messages}}
WHERE is_event
