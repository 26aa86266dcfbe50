SELECT gender, age_cat, count(*) AS clients
FROM {{banded_clients}}
GROUP BY ALL
ORDER BY gender NULLS FIRST, age_cat NULLS FIRST
