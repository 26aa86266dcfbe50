WITH seen AS (
    SELECT domain, uid, epoch_ms(ms)::DATE AS day FROM {{log_visits}} WHERE ms IS NOT NULL AND domain IS NOT NULL
), grid AS (
    SELECT domain, unnest((SELECT list(DISTINCT day) FROM seen)) AS day
    FROM (SELECT domain FROM seen GROUP BY domain ORDER BY count(*) DESC, domain LIMIT 1000)
)
SELECT grid.domain, grid.day, count(*) FILTER (seen.day = grid.day) AS visits, count(DISTINCT uid) AS users_7d
FROM grid
LEFT JOIN seen ON seen.domain = grid.domain AND seen.day BETWEEN grid.day - 6 AND grid.day
GROUP BY ALL
