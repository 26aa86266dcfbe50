WITH sites AS (
    SELECT uid, histogram(position) AS by_position
    FROM {{weblog_visits}} AS visits
    LEFT JOIN {{top_domains}} AS vocabulary ON vocabulary.domain = visits.host
    GROUP BY uid
), items AS (
    SELECT uid, sum(n)::BIGINT AS item_events
    FROM matrix_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM matrix_snapshots)
    GROUP BY uid
)
SELECT uid, item_events,
       [coalesce(by_position[slot::INT], 0)::INT FOR slot IN range(1000)] AS domain_features,
       times.* EXCLUDE (uid)
FROM items
JOIN sites USING (uid)
JOIN {{user_time_profiles}} AS times USING (uid)
