SELECT decoded AS domain, count(*) AS visits, count(member) AS cohort_visits
FROM {{log_visits}}
LEFT JOIN (SELECT unnest(autousers) AS member FROM cohort_lists) ON uid = member
WHERE uid IS NOT NULL AND ts IS NOT NULL AND decoded IS NOT NULL
GROUP BY decoded
HAVING cohort_visits > 0
