SELECT is_client, in_shop, in_weblogs, in_matrix, count(*) AS users
FROM (
    SELECT bool_or(store = 'clients') AS is_client, bool_or(store = 'shop') AS in_shop,
           bool_or(store = 'weblogs') AS in_weblogs, bool_or(store = 'matrix') AS in_matrix
    FROM (
        SELECT uid, 'clients' AS store FROM client_profiles
        UNION ALL
        SELECT uid, 'shop' FROM shop_visits
        UNION ALL
        SELECT uid, 'weblogs' FROM weblogs WHERE len(visits) > 0
        UNION ALL
        SELECT uid, 'matrix' FROM matrix_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM matrix_snapshots)
    )
    WHERE uid IS NOT NULL
    GROUP BY uid
)
GROUP BY ALL
