SELECT CAST((utc_time + to_minutes(CAST(tz_offset_min AS BIGINT))) AS DATE) AS local_date, count(DISTINCT user_id) AS n_users, count(*) AS n_checkins
FROM checkins WHERE utc_time IS NOT NULL AND tz_offset_min IS NOT NULL GROUP BY 1
