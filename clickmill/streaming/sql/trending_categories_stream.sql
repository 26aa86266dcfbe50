SELECT window_ts, translate(lower(category), ' -', '__') AS category,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'buy') AS buys
FROM (SELECT *, (floor(ms / 900000)::BIGINT - unnest([0, 1, 2, 3])) * 900 AS window_ts FROM {{parsed_messages}})
WHERE ms IS NOT NULL AND category IS NOT NULL AND event_type IN ('view', 'buy')
GROUP BY 1, 2
