WITH cells AS (
    SELECT uid, item_label,
           coalesce(max(n) FILTER (recency = 2), 0) AS old_n,
           coalesce(max(n) FILTER (recency = 1), 0) AS new_n
    FROM (SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS recency FROM matrix_snapshots)
    GROUP BY ALL
)
SELECT *, CASE WHEN old_n = 0 THEN 'added' WHEN new_n = 0 THEN 'removed' ELSE 'changed' END AS change_kind
FROM cells
WHERE old_n <> new_n
