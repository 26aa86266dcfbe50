SELECT date, category,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'buy') AS buys,
       coalesce(sum(price) FILTER (event_type = 'buy'), 0)::BIGINT AS revenue,
       count(DISTINCT uid) FILTER (event_type = 'buy') AS buyers
FROM (SELECT * REPLACE (coalesce(translate(lower(category), ' -', '__'), 'unknown') AS category) FROM {{archived_events}})
WHERE date IS NOT NULL AND event_type IN ('view', 'buy')
GROUP BY ROLLUP (date, category)
HAVING count(*) > 0
