WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY uid) AS domains
    FROM (SELECT DISTINCT uid, domain FROM {{weblog_visits}} WHERE uid IS NOT NULL AND domain IS NOT NULL)
    QUALIFY domains >= 5
)
SELECT a.uid AS uid_a, b.uid AS uid_b, count(*) AS shared_domains, count(*) / (a.domains + b.domains - count(*)) AS jaccard
FROM members AS a
JOIN members AS b ON a.domain = b.domain AND a.uid < b.uid
GROUP BY a.uid, b.uid, a.domains, b.domains
HAVING 5 * count(*) >= 2 * (a.domains + b.domains - count(*))
