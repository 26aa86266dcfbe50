SELECT msg_partition, msg_offset, event_type, item_id, uid, date AS p_date
FROM {{parsed_messages}}
WHERE event_type IN ('view', 'buy')
