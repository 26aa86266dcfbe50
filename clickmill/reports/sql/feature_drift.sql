WITH visits AS (
    SELECT true AS is_old, uid, ms, host FROM {{weblog_visits}} WHERE uid IS NOT NULL
    UNION ALL
    SELECT false, uid, ms, host FROM {{log_visits}} WHERE uid IS NOT NULL
), features AS (
    SELECT 'domain' AS kind, domain AS name FROM {{top_domains}}
    UNION ALL SELECT 'weekday', unnest(['mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun'])
    UNION ALL SELECT 'hour', unnest(range(24))::VARCHAR
), counts AS (
    SELECT is_old, uid, kind, name, count(*) AS n
    FROM (
        SELECT is_old, uid, unnest(['domain', 'weekday', 'hour']) AS kind,
               unnest([host, lower(strftime(epoch_ms(ms), '%a')), hour(epoch_ms(ms))::VARCHAR]) AS name
        FROM visits
    )
    GROUP BY ALL
), histograms AS (
    SELECT kind, name, coalesce(n, 0) AS n, count(*) FILTER (is_old) AS olds, count(*) FILTER (NOT is_old) AS news
    FROM (SELECT * FROM (SELECT DISTINCT is_old, uid FROM visits), features)
    LEFT JOIN counts USING (is_old, uid, kind, name)
    GROUP BY 1, 2, 3
)
SELECT kind, name, sum(n * olds) / sum(olds) AS old_mean, sum(n * news) / sum(news) AS new_mean, max(gap) AS distance
FROM (
    SELECT *, abs(sum(olds) OVER upward / sum(olds) OVER feature - sum(news) OVER upward / sum(news) OVER feature) AS gap
    FROM histograms
    WINDOW feature AS (PARTITION BY kind, name), upward AS (PARTITION BY kind, name ORDER BY n)
)
GROUP BY ALL
