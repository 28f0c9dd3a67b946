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
r AS (SELECT * EXCLUDE (source_file, line_no, fields) FROM v WHERE session_id IS NOT NULL),
d AS (SELECT DISTINCT * FROM r),
o AS (
  SELECT *, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon FROM d
  WINDOW w AS (PARTITION BY session_id ORDER BY utc_time, checkin_id NULLS FIRST, lat, lon)
),
k AS (
  SELECT session_id, count(*) AS n_distinct,
    sum(2 * 6371.0 * atan2(sqrt((pow(sin((radians(lat) - radians(prev_lat)) / 2), 2) + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2))), sqrt(greatest(0.0, 1 - (pow(sin((radians(lat) - radians(prev_lat)) / 2), 2) + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2)))))) AS km
  FROM o GROUP BY session_id
),
l AS (SELECT session_id, count(*) AS session_length FROM r GROUP BY session_id)
SELECT session_id, session_length, n_distinct, CASE WHEN n_distinct >= 4 THEN km END AS distance_km FROM l JOIN k USING (session_id)
