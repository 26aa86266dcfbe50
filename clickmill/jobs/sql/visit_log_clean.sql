SELECT outcome,
       count(*) AS log_rows,
       count(DISTINCT uid) AS users,
       count(DISTINCT decoded) FILTER (outcome = 'kept') AS domains
FROM (
    SELECT *, CASE WHEN uid IS NULL THEN 'no_uid'
                   WHEN ts IS NULL THEN 'no_time'
                   WHEN normalized IS NULL THEN 'undecodable'
                   WHEN NOT contains(normalized, 'http://') THEN 'not_http'
                   WHEN decoded IS NULL THEN 'no_domain'
                   ELSE 'kept' END AS outcome
    FROM {{log_visits}}
)
GROUP BY outcome
