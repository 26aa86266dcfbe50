WITH pairs AS (
    SELECT DISTINCT uid, web.category AS web_category, translate(lower(shop.category), ' -', '__') AS shop_category
    FROM {{web_category_visits}} AS web
    JOIN shop_visits AS shop USING (uid)
    WHERE event_type = 'buy' AND shop.category IS NOT NULL
)
SELECT web_category, shop_category, users,
       users * (SELECT count(DISTINCT uid) FROM pairs) / (web_users * shop_users) AS lift
FROM (SELECT web_category, shop_category, count(*) AS users FROM pairs GROUP BY ALL)
JOIN (SELECT web_category, count(DISTINCT uid) AS web_users FROM pairs GROUP BY ALL) USING (web_category)
JOIN (SELECT shop_category, count(DISTINCT uid) AS shop_users FROM pairs GROUP BY ALL) USING (shop_category)
