SELECT uid, 'shop_' || translate(lower(category), ' -', '__') AS label, count(*) AS visits, count(*) FILTER (streamed) AS added
FROM (
    SELECT uid, category, false AS streamed FROM shop_visits
    UNION ALL
    SELECT uid, category, true FROM {{parsed_messages}}
)
WHERE category IS NOT NULL AND uid IN (SELECT uid FROM client_profiles)
GROUP BY ALL
