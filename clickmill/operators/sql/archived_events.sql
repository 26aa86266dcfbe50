-- Every archived record with its numeric time and price.
SELECT *,
       TRY_CAST(regexp_extract(timestamp, '^([+-]?\d+)(\.\d+)?$', 1) AS BIGINT) AS ms,
       TRY_CAST(regexp_extract(item_price, '^([+-]?\d+)(\.\d+)?$', 1) AS BIGINT) AS price
FROM event_archive
