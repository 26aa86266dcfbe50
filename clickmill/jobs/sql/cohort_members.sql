SELECT uid, listings, (SELECT count(*) FROM visit_log WHERE visit_log.uid = members.uid) AS log_rows
FROM {{cohort_listings}} AS members
