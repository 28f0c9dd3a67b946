WITH k AS (
  SELECT row_number() OVER () AS pid, lower(regexp_replace(strip_accents(text), '[^\x00-\x7F]', '', 'g')) AS folded FROM tweets WHERE lang = 'en' AND place_type = 'city' AND country_code = 'US'
),
t AS (SELECT pid, unnest(CASE WHEN folded IS NULL THEN NULL WHEN folded = '' THEN [''] WHEN rtrim(folded, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(folded, ' '), ' ') END) AS token FROM k)
SELECT token, count(*) AS n_occurrences, count(DISTINCT pid) AS n_posts FROM t WHERE token <> '' GROUP BY token
