SELECT uid, age_cat, gender, label, visits
FROM {{banded_clients}}
LEFT JOIN (FROM {{shop_category_counts}} UNION ALL FROM {{web_category_counts}}) USING (uid)
