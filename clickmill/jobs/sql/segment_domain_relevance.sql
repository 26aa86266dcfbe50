WITH counts AS (
    SELECT gender, age_cat, decoded AS site, count(*)::DOUBLE AS m
    FROM {{log_visits}}
    LEFT JOIN {{banded_clients}} USING (uid)
    WHERE uid IS NOT NULL AND ts IS NOT NULL AND decoded IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT gender, age_cat, site AS domain,
           m * m / (sum(m) OVER (PARTITION BY site) * sum(m) OVER (PARTITION BY gender, age_cat)) AS relevance
    FROM counts
)
SELECT *
FROM scored
WHERE gender IN ('F', 'M') AND age_cat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gender, age_cat ORDER BY relevance DESC, domain) <= 200
