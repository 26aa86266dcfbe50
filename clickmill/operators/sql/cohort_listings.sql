-- How often each id is listed.
SELECT uid, count(*) AS listings
FROM (SELECT unnest(autousers) AS uid FROM cohort_lists)
WHERE uid IS NOT NULL
GROUP BY uid
