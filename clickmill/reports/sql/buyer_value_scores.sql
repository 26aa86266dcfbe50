SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_ms) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS money_score
FROM (
    SELECT uid, max(timestamp) AS last_ms, count(*) AS purchases, coalesce(sum(item_price), 0)::BIGINT AS revenue
    FROM shop_visits
    WHERE event_type = 'buy' AND uid IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY uid
)
