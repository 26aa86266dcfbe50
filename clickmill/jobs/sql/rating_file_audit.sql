SELECT file_name,
       count(*) AS lines,
       count(rating) AS valid,
       count(*) FILTER (NOT well_shaped) AS bad_shape,
       count(*) FILTER (well_shaped AND rating IS NULL) AS bad_rating
FROM {{checked_rating_lines}}
GROUP BY file_name
