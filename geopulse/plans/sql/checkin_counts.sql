SELECT count(DISTINCT user_id) AS n_users, count(*) AS n_checkins, count(DISTINCT session_id) AS n_sessions
FROM checkins
