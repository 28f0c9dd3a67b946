SELECT CAST(hour((utc_time + to_minutes(CAST(tz_offset_min AS BIGINT)))) AS INTEGER) AS local_hour, count(*) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM checkins WHERE utc_time IS NOT NULL AND tz_offset_min IS NOT NULL GROUP BY 1
