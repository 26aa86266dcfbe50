SELECT max(max(date)) OVER () AS snapshot_date, uid, item_label, count(*) AS n
FROM {{archived_item_events}}
GROUP BY uid, item_label
QUALIFY snapshot_date IS NOT NULL
