WITH added AS (
    FROM {{users_items_matrix}}
), others AS (
    FROM matrix_snapshots WHERE snapshot_date <> (SELECT max(snapshot_date) FROM added)
)
SELECT (SELECT max(snapshot_date) FROM added) AS snapshot_date, uid, item_label, sum(n)::BIGINT AS n
FROM (
    SELECT uid, item_label, n FROM added
    UNION ALL
    SELECT uid, item_label, n FROM others WHERE snapshot_date = (SELECT max(snapshot_date) FROM others)
)
GROUP BY uid, item_label
HAVING sum(n) <> 0
