SELECT msg_partition,
       count(*) AS messages,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'buy') AS buys,
       count(*) FILTER (is_event) - views - buys AS other_events,
       count(*) FILTER (NOT is_event) AS unreadable
FROM {{parsed_messages}}
GROUP BY msg_partition
