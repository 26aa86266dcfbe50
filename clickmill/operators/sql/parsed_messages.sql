-- Every message with its event fields as text, its numeric time and price, and its day.
WITH objects AS MATERIALIZED (
    SELECT *, CASE WHEN encode(text) = value AND json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
    FROM (SELECT *, decode(value, 'replace') AS text FROM shop_topic)
), fields AS (
    SELECT msg_partition, msg_offset, epoch_us(appended_at) AS appended_us, value, body IS NOT NULL AS is_event,
           body ->> 'event_type' AS event_type, body ->> 'category' AS category, body ->> 'item_id' AS item_id,
           body ->> 'item_price' AS item_price, body ->> 'timestamp' AS timestamp, body ->> 'uid' AS uid
    FROM objects
)
SELECT *,
       TRY_CAST(regexp_extract(timestamp, '^([+-]?\d+)(\.\d+)?$', 1) AS BIGINT) AS ms,
       TRY_CAST(regexp_extract(item_price, '^([+-]?\d+)(\.\d+)?$', 1) AS BIGINT) AS price,
       strftime(epoch_ms(ms), '%Y%m%d') AS date
FROM fields
