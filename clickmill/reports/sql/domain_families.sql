WITH RECURSIVE between_sites AS (
    SELECT a, b, count(*) AS moves, sum(count(*)) OVER (PARTITION BY a) AS of_a, sum(count(*)) OVER (PARTITION BY b) AS of_b
    FROM (SELECT unnest([from_domain, to_domain]) AS a, unnest([to_domain, from_domain]) AS b FROM {{site_moves}})
    GROUP BY a, b
), links AS (
    SELECT a, b FROM between_sites WHERE moves >= 2 AND 20 * moves >= greatest(of_a, of_b)
), reach(domain, relative) AS (
    SELECT a, a FROM links
    UNION
    SELECT domain, b FROM reach JOIN links ON a = relative
)
SELECT domain, min(relative) AS family, count(*) AS family_size
FROM reach
GROUP BY domain
