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
n AS (
  SELECT DISTINCT source_file,
    CAST(try_strptime(regexp_extract(source_file, '^checkins_([0-9]{8})_(.+)_[0-9]{3}\.tsv$', 1), '%Y%m%d') AS DATE) AS file_date,
    regexp_extract(source_file, '^checkins_([0-9]{8})_(.+)_[0-9]{3}\.tsv$', 2) AS feed
  FROM checkin_lines
),
g AS (SELECT source_file, file_date, CASE WHEN file_date IS NOT NULL THEN feed END AS feed FROM n),
d AS (
  SELECT g.source_file, v.line_no,
    date_diff('day', (SELECT min(o.file_date) FROM g o WHERE o.feed = g.feed AND o.file_date >= CAST(v.utc_time AS DATE) + 2), g.file_date) AS late_by
  FROM g JOIN v USING (source_file)
)
SELECT g.source_file, g.feed, g.file_date, count(d.line_no) AS n_checkins,
  count(*) FILTER (late_by > 0) AS n_late, greatest(coalesce(max(late_by), 0), 0) AS max_days_late
FROM g LEFT JOIN d USING (source_file) GROUP BY ALL
