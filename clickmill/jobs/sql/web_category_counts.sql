SELECT uid, 'web_' || category AS label, visits
FROM {{web_category_visits}}
