WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS users FROM (SELECT DISTINCT uid, item FROM {{latest_cell_actions}})
), pairs AS (
    SELECT a.item, b.item AS other_item, count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
    FROM held AS a
    JOIN held AS b ON a.uid = b.uid AND a.item <> b.item
    GROUP BY a.item, b.item, a.users, b.users
)
SELECT item, row_number() OVER (PARTITION BY item ORDER BY jaccard DESC, other_item)::INT AS place,
       other_item, shared_users, jaccard
FROM pairs
QUALIFY place <= 10
