-- The positive view and buy cells of the newest matrix.
SELECT uid, split_part(item_label, '_', 1) AS event_type, regexp_replace(item_label, '^(view|buy)_', '') AS item, n
FROM matrix_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM matrix_snapshots)
  AND n > 0 AND regexp_matches(item_label, '^(view|buy)_')
