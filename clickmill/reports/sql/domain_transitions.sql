SELECT from_domain, to_domain, count(*) AS moves, count(DISTINCT uid) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_domain) AS share
FROM {{site_moves}}
GROUP BY from_domain, to_domain
