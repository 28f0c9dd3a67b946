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
v AS (
  SELECT source_file, line_no,
    nullif(f[1], '') AS checkin_id, nullif(f[2], '') AS user_id, nullif(f[3], '') AS session_id,
    utc_time, tz_offset_min, lat, lon,
    nullif(f[8], '') AS category, nullif(f[9], '') AS subcategory,
    CASE WHEN n > 9 THEN f[10:] ELSE CAST([] AS VARCHAR[]) END AS extra, f AS fields
  FROM c WHERE reason IS NULL
),
pts AS (
  SELECT DISTINCT lat, lon FROM v WHERE lat IS NOT NULL AND lon IS NOT NULL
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
kc AS (SELECT v.*, b.city, b.country FROM v JOIN best b ON v.lat = b.lat AND v.lon = b.lon)
SELECT country, count(DISTINCT city) AS n_cities, count(*) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM kc GROUP BY country
