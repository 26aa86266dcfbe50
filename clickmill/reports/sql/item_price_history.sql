WITH events AS (
    SELECT translate(lower(item_id), ' -', '__') AS item, epoch_ms(timestamp)::DATE AS day, item_price, event_type
    FROM shop_visits
    WHERE item_id IS NOT NULL AND item_price IS NOT NULL AND timestamp IS NOT NULL
), daily AS (
    SELECT item, day, item_price AS list_price
    FROM events
    WHERE event_type = 'view'
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY item, day ORDER BY count(*) DESC, item_price DESC) = 1
), periods AS (
    SELECT item, day AS valid_from, lead(day) OVER (PARTITION BY item ORDER BY day) AS valid_to, list_price
    FROM (FROM daily QUALIFY list_price IS DISTINCT FROM lag(list_price) OVER (PARTITION BY item ORDER BY day))
)
SELECT periods.*, count(item_price) AS purchases, count(*) FILTER (item_price < list_price) AS discounted
FROM periods
LEFT JOIN events
    ON events.item = periods.item AND event_type = 'buy' AND day >= valid_from AND (day < valid_to OR valid_to IS NULL)
GROUP BY ALL
