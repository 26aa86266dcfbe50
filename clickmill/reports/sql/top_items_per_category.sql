SELECT week, category,
       row_number() OVER (PARTITION BY week, category ORDER BY revenue DESC, item)::INT AS place,
       item, revenue, purchases
FROM (
    SELECT date_trunc('week', epoch_ms(timestamp))::DATE AS week,
           translate(lower(category), ' -', '__') AS category,
           translate(lower(item_id), ' -', '__') AS item,
           coalesce(sum(item_price), 0)::BIGINT AS revenue,
           count(*) AS purchases
    FROM shop_visits
    WHERE event_type = 'buy' AND category IS NOT NULL AND item_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY 1, 2, 3
)
QUALIFY place <= 5
