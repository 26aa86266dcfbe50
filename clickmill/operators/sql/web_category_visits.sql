-- Visits per user and web category, once for each matching lookup row.
SELECT uid, translate(lower(category), ' -', '__') AS category, count(*) AS visits
FROM {{weblog_visits}}
JOIN domain_cats USING (domain)
WHERE uid IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2
