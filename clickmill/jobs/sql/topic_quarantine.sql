SELECT msg_partition, msg_offset,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN NOT is_event THEN 'not_json'
            WHEN event_type IS NULL THEN 'no_type'
            WHEN ms IS NULL THEN 'bad_time'
            WHEN item_id IS NULL THEN 'no_item'
            WHEN event_type = 'buy' AND price IS NULL THEN 'bad_price' END AS reason
FROM {{parsed_messages}}
WHERE reason IS NOT NULL
