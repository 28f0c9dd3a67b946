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
allf AS (SELECT source_file, count(*) AS n_lines FROM checkin_lines GROUP BY source_file),
s AS (
  SELECT source_file,
    count(*) FILTER (WHERE reason IS NULL) AS n_valid,
    count(*) FILTER (WHERE reason = 'short_row') AS n_short,
    count(*) FILTER (WHERE reason = 'bad_time') AS n_bad_time,
    count(*) FILTER (WHERE reason = 'bad_offset') AS n_bad_offset,
    count(*) FILTER (WHERE reason = 'bad_coordinate') AS n_bad_coordinate,
    min(utc_time) FILTER (WHERE reason IS NULL) AS min_utc,
    max(utc_time) FILTER (WHERE reason IS NULL) AS max_utc
  FROM c GROUP BY source_file
)
SELECT a.source_file, a.n_lines, coalesce(s.n_valid, 0) AS n_valid, coalesce(s.n_short, 0) AS n_short,
  coalesce(s.n_bad_time, 0) AS n_bad_time, coalesce(s.n_bad_offset, 0) AS n_bad_offset,
  coalesce(s.n_bad_coordinate, 0) AS n_bad_coordinate, s.min_utc, s.max_utc
FROM allf a LEFT JOIN s USING (source_file)
