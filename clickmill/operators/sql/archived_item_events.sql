-- The archived views and buys that count in the matrix.
SELECT uid, translate(lower(event_type || '_' || item_id), ' -', '__') AS item_label, date
FROM event_archive
WHERE event_type IN ('view', 'buy') AND uid IS NOT NULL AND item_id IS NOT NULL
