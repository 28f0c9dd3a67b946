WITH body AS (
  SELECT source_file, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS b
  FROM checkin_lines WHERE line_no <> 1
),
f AS (SELECT *, string_split(b, chr(9)) AS f FROM body),
p AS (
  SELECT *, len(f) AS n,
    CASE WHEN regexp_full_match(coalesce(f[4], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS utc_time,
    CASE WHEN regexp_full_match(coalesce(f[5], ''), '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS tz_offset_min,
    CASE WHEN regexp_full_match(coalesce(f[6], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[6] AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(coalesce(f[7], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[7] AS DOUBLE) END AS lon
  FROM f
),
c AS (
  SELECT *,
    CASE WHEN n < 7 THEN 'short_row' WHEN utc_time IS NULL THEN 'bad_time'
         WHEN tz_offset_min IS NULL THEN 'bad_offset'
         WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinate' END AS reason
  FROM p
),
records AS (
  SELECT source_file, line_no,
    nullif(f[1], '') AS checkin_id, nullif(f[2], '') AS user_id, nullif(f[3], '') AS session_id,
    utc_time, tz_offset_min, lat, lon,
    nullif(f[8], '') AS category, nullif(f[9], '') AS subcategory,
    CASE WHEN n > 9 THEN f[10:] ELSE CAST([] AS VARCHAR[]) END AS extra, f AS fields
  FROM c WHERE reason IS NULL
),
lex AS (
  SELECT word, max(p) AS polarity FROM (
    SELECT word, -1 AS p FROM negative_words UNION ALL SELECT word, 1 AS p FROM positive_words
  ) GROUP BY word
),
split AS (SELECT row_number() OVER () AS pid, string_split(line, chr(9)) AS f FROM tweet_lines),
located AS (
  SELECT pid, TRY_CAST(f[1] AS BIGINT) AS epoch_s, TRY_CAST(f[9] AS BIGINT) AS off,
    lower(regexp_replace(strip_accents(f[11]), '[^\x00-\x7F]', '', 'g')) AS folded, CASE WHEN regexp_full_match(coalesce(regexp_replace(f[12], '\r$', ''), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(f[12], '\r$', '') AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(coalesce(regexp_replace(f[13], '\r$', ''), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(f[13], '\r$', '') AS DOUBLE) END AS lon
  FROM split
  WHERE len(f) >= 13 AND f[6] = 'en' AND f[4] = 'city'
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[9], '[+-]?[0-9]+')
),
posts AS (SELECT *, DATE '1970-01-01' + CAST(floor((epoch_s + 60 * off) / 86400) AS INT) AS local_date FROM located WHERE lat IS NOT NULL AND lon IS NOT NULL),
words AS (
  SELECT pid, unnest(CASE WHEN folded = '' THEN [''] WHEN rtrim(folded, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(folded, ' '), ' ') END) AS word FROM posts
),
signs AS (SELECT pid, CAST(sign(sum(polarity)) AS INT) AS polarity FROM words JOIN lex USING (word) GROUP BY pid),
pts AS (SELECT lat, lon FROM posts UNION SELECT lat, lon FROM records),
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
facts AS (
  SELECT b.city_ord, CAST(utc_time + to_minutes(tz_offset_min) AS DATE) AS local_date, user_id, 1 AS checkin, 0 AS post, 0 AS polarity
  FROM records r JOIN best b ON r.lat = b.lat AND r.lon = b.lon
  UNION ALL
  SELECT b.city_ord, local_date, NULL, 0, 1, coalesce(s.polarity, 0)
  FROM posts p JOIN best b ON p.lat = b.lat AND p.lon = b.lon LEFT JOIN signs s USING (pid)
)
SELECT city_ord, local_date, city, country, CAST(sum(checkin) AS BIGINT) AS n_checkins, count(DISTINCT user_id) AS n_users,
  CAST(sum(post) AS BIGINT) AS n_posts, CAST(sum(polarity) AS BIGINT) AS polarity_sum
FROM facts JOIN cities USING (city_ord) GROUP BY ALL
