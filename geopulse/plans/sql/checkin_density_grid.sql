SELECT round(floor(lat * 10) / 10, 1) AS cell_lat, round(floor(lon * 10) / 10, 1) AS cell_lon,
  count(*) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM checkins
WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY 1, 2
