SELECT user_id, min(utc_time) AS first_utc, max(utc_time) AS last_utc,
  count(DISTINCT CAST((utc_time + to_minutes(CAST(tz_offset_min AS BIGINT))) AS DATE)) AS active_days, count(DISTINCT session_id) AS n_sessions, count(*) AS n_checkins
FROM checkins GROUP BY user_id
