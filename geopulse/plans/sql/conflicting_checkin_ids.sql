WITH v AS (
  SELECT checkin_id, user_id, session_id, utc_time, tz_offset_min, lat, lon, category, subcategory, count(*) AS k
  FROM checkins GROUP BY ALL
)
SELECT checkin_id, count(*) AS n_versions, CAST(sum(k) AS BIGINT) AS n_rows FROM v GROUP BY checkin_id HAVING count(*) >= 2
