SELECT gender, age_cat, category,
       count(*) AS purchases, count(DISTINCT uid) AS buyers, coalesce(sum(item_price), 0)::BIGINT AS revenue
FROM (
    SELECT uid, item_price, coalesce(gender, 'unknown') AS gender, coalesce(age_cat, 'unknown') AS age_cat,
           coalesce(translate(lower(category), ' -', '__'), 'unknown') AS category
    FROM shop_visits
    JOIN {{banded_clients}} USING (uid)
    WHERE event_type = 'buy'
)
GROUP BY CUBE (gender, age_cat, category)
HAVING count(*) > 0
