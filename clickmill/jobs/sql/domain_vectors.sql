WITH users AS (
    SELECT uid, histogram(position) AS by_position, count(*) - count(position) AS other_visits
    FROM {{log_visits}} AS visits
    LEFT JOIN {{top_domains}} AS vocabulary ON vocabulary.domain = visits.host
    WHERE uid IS NOT NULL
    GROUP BY uid
)
SELECT uid, [coalesce(by_position[slot::INT], 0)::INT FOR slot IN range(1000)] AS domain_features, other_visits
FROM users
