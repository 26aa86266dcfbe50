SELECT uid, 'shop_' || translate(lower(category), ' -', '__') AS label, count(*) AS visits
FROM shop_visits
WHERE uid IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
