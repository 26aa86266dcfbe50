WITH active AS (
    SELECT DISTINCT uid, date_trunc('week', epoch_ms(timestamp))::DATE AS week
    FROM shop_visits
    WHERE uid IS NOT NULL AND timestamp IS NOT NULL
), counts AS (
    SELECT first_week, ((week - first_week) // 7)::INT AS weeks_later, count(*) AS users
    FROM (SELECT week, min(week) OVER (PARTITION BY uid) AS first_week FROM active)
    GROUP BY ALL
)
SELECT *, users / max(users) FILTER (weeks_later = 0) OVER (PARTITION BY first_week) AS retention
FROM counts
