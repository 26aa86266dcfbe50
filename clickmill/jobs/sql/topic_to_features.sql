WITH added AS (
    FROM {{archive_events}} WHERE uid IS NOT NULL AND item_id IS NOT NULL
), others AS (
    FROM matrix_snapshots WHERE snapshot_date <> (SELECT max(date) FROM added)
), counts AS (
    SELECT uid,
           coalesce(sum(n) FILTER (starts_with(item_label, 'view_')), 0)::BIGINT AS views,
           coalesce(sum(n) FILTER (starts_with(item_label, 'buy_')), 0)::BIGINT AS buys
    FROM (
        SELECT uid, event_type || '_' AS item_label, 1 AS n FROM added
        UNION ALL
        SELECT uid, item_label, n FROM others WHERE snapshot_date = (SELECT max(snapshot_date) FROM others)
    )
    GROUP BY uid
), browsing AS (
    SELECT uid, count(visit.timestamp) AS timed_visits,
           count(*) FILTER (hour(epoch_ms(visit.timestamp)) BETWEEN 9 AND 17) / count(*) AS web_fraction_work_hours
    FROM (SELECT uid, unnest(visits) AS visit FROM weblogs)
    GROUP BY uid
)
SELECT uid, (SELECT max(date) FROM added) AS snapshot_date, views, buys, timed_visits, web_fraction_work_hours
FROM counts
JOIN browsing USING (uid)
WHERE (SELECT max(date) FROM added) IS NOT NULL
