SELECT decoded, domain AS decoded_lower, host, count(*) AS visits
FROM {{log_visits}}
WHERE (decoded IS DISTINCT FROM domain) OR (decoded IS DISTINCT FROM host)
GROUP BY ALL
