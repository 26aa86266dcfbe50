SELECT epoch_ms(ms)::DATE AS day, gender, age_cat, count(*) AS purchases, coalesce(sum(price), 0)::BIGINT AS revenue
FROM {{parsed_messages}}
LEFT JOIN {{banded_clients}} USING (uid)
WHERE event_type = 'buy' AND ms IS NOT NULL
GROUP BY ALL
