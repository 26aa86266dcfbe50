-- The clients with their age band.
SELECT uid,
       CASE WHEN age BETWEEN 18 AND 24 THEN '18-24'
            WHEN age BETWEEN 25 AND 34 THEN '25-34'
            WHEN age BETWEEN 35 AND 44 THEN '35-44'
            WHEN age BETWEEN 45 AND 54 THEN '45-54'
            WHEN age IS NOT NULL THEN '>=55' END AS age_cat,
       gender
FROM client_profiles
