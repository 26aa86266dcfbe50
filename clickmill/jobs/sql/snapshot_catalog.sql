SELECT snapshot_date,
       lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
       snapshot_date = max(snapshot_date) OVER () AS is_latest,
       count(DISTINCT uid) AS users,
       count(DISTINCT item_label) AS labels,
       count(*) AS cells,
       sum(n)::BIGINT AS events
FROM matrix_snapshots
GROUP BY snapshot_date
