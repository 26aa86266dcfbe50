WITH RECURSIVE held AS (
    SELECT uid, category FROM {{web_category_visits}}
), holders(categories, uid) AS (
    SELECT DISTINCT []::VARCHAR[], uid FROM held
    UNION ALL
    SELECT list_append(categories, category), uid
    FROM holders
    JOIN held USING (uid)
    WHERE len(categories) = 0 OR category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest((SELECT count(DISTINCT uid) FROM held) / 20, 5)
)
SELECT categories, count(*) AS users, count(*) / (SELECT count(DISTINCT uid) FROM held) AS support
FROM holders
WHERE len(categories) > 0
GROUP BY categories
