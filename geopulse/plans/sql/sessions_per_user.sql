SELECT user_id, count(DISTINCT session_id) AS n_sessions, count(*) AS n_checkins
FROM checkins GROUP BY user_id
