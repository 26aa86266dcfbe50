WITH actions AS (FROM {{latest_cell_actions}}),
     buys AS (FROM actions WHERE event_type = 'buy')
SELECT uid, item, n AS views, (SELECT count(*) FROM buys WHERE buys.item = actions.item) AS item_buyers
FROM actions
WHERE event_type = 'view' AND NOT EXISTS (FROM buys WHERE buys.uid = actions.uid AND buys.item = actions.item)
