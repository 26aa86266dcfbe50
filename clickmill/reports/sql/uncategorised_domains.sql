WITH listed AS (SELECT domain FROM domain_cats WHERE domain IS NOT NULL AND category IS NOT NULL)
SELECT domain, count(*) AS visits, count(DISTINCT uid) AS users,
       domain IN (SELECT regexp_replace(lower(trim(domain, ' ')), '^www\.', '') FROM listed) AS near_match
FROM {{weblog_visits}}
WHERE uid IS NOT NULL AND domain IS NOT NULL AND domain NOT IN (FROM listed)
GROUP BY domain
