SELECT uid, item_label, sum(n)::BIGINT AS n
FROM (
    SELECT uid, item_label, n FROM matrix_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM matrix_snapshots)
    UNION ALL
    SELECT uid, translate(lower(event_type || '_' || item_id), ' -', '__'), 1
    FROM {{parsed_messages}}
    WHERE event_type IN ('view', 'buy') AND uid IS NOT NULL AND item_id IS NOT NULL
)
GROUP BY ALL
