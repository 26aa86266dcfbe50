-- Every rating line with its fields; only a valid line has a rating.
SELECT file_name, len(fields) = 4 AS well_shaped,
       trim(fields[1], ' ') AS user_id, trim(fields[2], ' ') AS film, trim(fields[4], ' ') AS time,
       CASE WHEN well_shaped AND regexp_full_match(fields[3], ' *[1-5] *') THEN TRY_CAST(fields[3] AS INT) END AS rating
FROM (SELECT file_name, string_split(line, chr(9)) AS fields FROM rating_lines)
