WITH v AS (
  SELECT checkin_id, user_id, session_id, utc_time, tz_offset_min, lat, lon, category, subcategory, count(*) AS k
  FROM checkins WHERE session_id IS NOT NULL GROUP BY ALL
)
SELECT session_id, count(*) AS n_distinct, CAST(sum(k) AS BIGINT) AS n_rows FROM v GROUP BY session_id
