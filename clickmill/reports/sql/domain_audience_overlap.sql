WITH audiences AS (
    SELECT DISTINCT uid, domain FROM {{log_visits}} WHERE uid IS NOT NULL AND domain IS NOT NULL
), largest AS (
    FROM audiences
    JOIN (SELECT domain, count(*) AS users FROM audiences GROUP BY domain ORDER BY users DESC, domain LIMIT 200) USING (domain)
)
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared_users,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM largest AS a
JOIN largest AS b ON a.uid = b.uid AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.users, b.users
