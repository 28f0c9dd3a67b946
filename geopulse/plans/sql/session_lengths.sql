SELECT session_id, count(*) AS session_length FROM checkins WHERE session_id IS NOT NULL GROUP BY session_id
