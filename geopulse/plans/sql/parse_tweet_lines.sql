WITH f AS (SELECT *, string_split(line, chr(9)) AS f FROM tweet_lines),
c AS (
  SELECT *, len(f) AS n,
    CASE WHEN regexp_full_match(coalesce(f[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS epoch_s,
    CASE WHEN regexp_full_match(coalesce(f[9], ''), '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS off
  FROM f
),
r AS (
  SELECT *,
    CASE WHEN n < 11 THEN 'short_row' WHEN epoch_s IS NULL THEN 'bad_epoch'
         WHEN NOT (f[9] = '' OR off IS NOT NULL) THEN 'bad_offset' END AS reason
  FROM c
),
v AS (
  SELECT source_file, line_no, epoch_s, f[3] AS country_code, f[4] AS place_type, f[5] AS place_name,
         f[6] AS lang, off AS tz_offset_min, f[11] AS text
  FROM r WHERE reason IS NULL
)
SELECT * FROM v
