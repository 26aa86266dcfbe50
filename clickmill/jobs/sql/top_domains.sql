SELECT host AS domain, (row_number() OVER (ORDER BY host) - 1)::INT AS position, visits
FROM (
    SELECT host, count(*) AS visits
    FROM {{weblog_visits}}
    WHERE host <> 'null'
    GROUP BY host
    ORDER BY visits DESC, host
    LIMIT 1000
)
