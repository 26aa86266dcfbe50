SELECT list(of_film ORDER BY rating) AS hist_film, list(of_all ORDER BY rating) AS hist_all
FROM (
    SELECT rating, count(*) FILTER (film = '98') AS of_film, count(film) AS of_all
    FROM range(1, 6) AS scale(rating)
    LEFT JOIN {{checked_rating_lines}} USING (rating)
    GROUP BY rating
)
