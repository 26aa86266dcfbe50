SELECT film,
       [count(*) FILTER (rating = 1), count(*) FILTER (rating = 2), count(*) FILTER (rating = 3),
        count(*) FILTER (rating = 4), count(*) FILTER (rating = 5)] AS hist,
       count(*) AS ratings,
       count(DISTINCT user_id) AS raters,
       avg(rating) AS mean_rating
FROM {{checked_rating_lines}}
WHERE rating IS NOT NULL
GROUP BY film
