SELECT domain, cohort_visits::DOUBLE * cohort_visits / (visits::DOUBLE * sum(cohort_visits) OVER ()) AS relevance
FROM {{cohort_domain_visits}}
ORDER BY relevance DESC, domain
LIMIT 200
