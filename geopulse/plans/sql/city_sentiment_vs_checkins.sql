WITH lex AS (
  SELECT word, CAST(max(p) AS INTEGER) AS polarity FROM (
    SELECT word, -1 AS p FROM negative_words UNION ALL SELECT word, 1 AS p FROM positive_words
  ) WHERE word IS NOT NULL GROUP BY word
),
kept AS (
  SELECT *, row_number() OVER () AS pid FROM tweets
  WHERE lang = 'en' AND place_type = 'city' AND country_code = 'US' AND tz_offset_min IS NOT NULL
),
folded AS (
  SELECT *, lower(regexp_replace(strip_accents(text), '[^\x00-\x7F]', '', 'g')) AS folded FROM kept
),
tok AS (
  SELECT *, CASE WHEN folded IS NULL THEN NULL WHEN folded = '' THEN [''] WHEN rtrim(folded, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(folded, ' '), ' ') END AS tokens FROM folded
),
hits AS (
  SELECT pid, sum(coalesce(l.polarity, 0)) AS s
  FROM (SELECT pid, unnest(tokens) AS t FROM tok) x LEFT JOIN lex l ON l.word = x.t
  GROUP BY pid
),
pol AS (
  SELECT tok.*, CAST(coalesce(h.s, 0) AS INTEGER) AS score, CAST(sign(coalesce(h.s, 0)) AS INTEGER) AS polarity,
         DATE '1970-01-01' + CAST(floor((epoch_s + 60 * tz_offset_min) / 86400.0) AS INTEGER) AS local_date
  FROM tok LEFT JOIN hits h ON h.pid = tok.pid
),
mix AS (SELECT place_name, count(*) FILTER (WHERE polarity = 1) AS n_positive, count(*) FILTER (WHERE polarity = 0) AS n_neutral,
  count(*) FILTER (WHERE polarity = -1) AS n_negative, count(*) AS n_posts, CAST(sum(polarity) AS BIGINT) AS polarity_sum
FROM pol GROUP BY place_name),
pts AS (
  SELECT DISTINCT lat, lon FROM checkins WHERE lat IS NOT NULL AND lon IS NOT NULL
),
pairs AS (
  SELECT p.lat, p.lon, c.city_ord, c.city, c.country, c.city_lat, c.city_lon,
         2 * 6371.0 * atan2(sqrt((pow(sin((radians(c.city_lat) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(c.city_lat)) * pow(sin((radians(c.city_lon) - radians(p.lon)) / 2), 2))), sqrt(greatest(0.0, 1 - (pow(sin((radians(c.city_lat) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(c.city_lat)) * pow(sin((radians(c.city_lon) - radians(p.lon)) / 2), 2))))) AS dist_km
  FROM pts p CROSS JOIN cities c
),
best AS (
  SELECT lat, lon, city_ord, city, country, city_lat, city_lon, dist_km FROM (
    SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY dist_km, city_ord) AS rn FROM pairs
  ) WHERE rn = 1
),
kc AS (SELECT k.*, b.city_ord, b.city, b.country, b.dist_km, b.city_lat, b.city_lon FROM checkins k JOIN best b ON k.lat = b.lat AND k.lon = b.lon),
pc AS (SELECT city_ord, count(*) AS n FROM kc GROUP BY city_ord)
SELECT c.city_ord, c.city, CAST(coalesce(m.n_posts, 0) AS BIGINT) AS n_posts,
  CAST(coalesce(m.polarity_sum, 0) AS BIGINT) AS polarity_sum, CAST(coalesce(pc.n, 0) AS BIGINT) AS n_checkins
FROM cities c LEFT JOIN mix m ON m.place_name = c.city LEFT JOIN pc ON pc.city_ord = c.city_ord
WHERE c.country_code = 'US'
