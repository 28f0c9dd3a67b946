SELECT session_length, count(*) AS n_sessions FROM (
  SELECT session_id, count(*) AS session_length FROM checkins WHERE session_id IS NOT NULL GROUP BY session_id
) GROUP BY session_length ORDER BY session_length
