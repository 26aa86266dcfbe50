-- Every logged URL with its domain under each of the three rules.
WITH urls AS (
    SELECT url FROM visit_log
    UNION
    SELECT unnest(visits).url FROM weblogs
), decoded AS (
    SELECT url,
           CASE WHEN NOT contains(regexp_replace(url, '%[0-9A-Fa-f]{2}', '', 'g'), '%') THEN coalesce(
               try(url_decode(replace(url, '+', ' '))),
               try(url_decode(regexp_replace(replace(url, '+', ' '), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g')))
           ) END AS text
    FROM urls
), normalized AS (
    SELECT url,
           text.translate(' ' || chr(9), '').replace('%3A', ':').replace('%2F', '/')
               .replace('https://', 'http://').replace('http://www.', 'http://') AS cased,
           text.lower().translate(' ' || chr(9), '')
               .replace('https://', 'http://').replace('http://www.', 'http://') AS lowered,
           regexp_extract(
               regexp_replace(url, '%[0-9A-Fa-f]{2}|[^\x00-\x9f\p{Z}]', '~', 'g'),
               '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[\w!~*''().;:&=+$,-]*@)?'
               || '((?:[[:alnum:]](?:[[:alnum:]-]*[[:alnum:]])?\.)*[[:alpha:]](?:[[:alnum:]-]*[[:alnum:]])?\.?|\d+(?:\.\d+){3})'
               || '(?::\d*)?(?:/[\w!~*''().;:&=+$,@/-]*)?(?:\?[\w!~*''().;:&=+$,@/?\[\]-]*)?(?:#[\w!~*''().;:&=+$,@/?\[\]-]*)?$',
               1
           ) AS host
    FROM decoded
)
SELECT url,
       cased AS normalized,
       CASE WHEN contains(cased, 'http://') AND contains(split_part(cased, '/', 3), '.')
            THEN split_part(cased, '/', 3) END AS decoded,
       CASE WHEN contains(lowered, 'http://') AND contains(split_part(lowered, '/', 3), '.')
            THEN split_part(lowered, '/', 3) END AS domain,
       regexp_replace(lower(nullif(host, '')), 'www.', '', 'g') AS host
FROM normalized
