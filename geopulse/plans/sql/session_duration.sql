SELECT session_id, min(utc_time) AS first_utc, max(utc_time) AS last_utc,
  CAST(date_diff('second', min(utc_time), max(utc_time)) AS BIGINT) AS duration_s, count(*) AS n_rows
FROM checkins WHERE session_id IS NOT NULL AND utc_time IS NOT NULL GROUP BY session_id
