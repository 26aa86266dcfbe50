-- Every entry of every browsing history with its domains.
SELECT *
FROM (SELECT uid, visit.timestamp AS ms, visit.url AS url FROM (SELECT uid, unnest(visits) AS visit FROM weblogs))
LEFT JOIN {{url_domains}} USING (url)
