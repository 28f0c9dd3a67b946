WITH d AS (
  SELECT DISTINCT * FROM checkins
  WHERE session_id IS NOT NULL AND utc_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
o AS (
  SELECT *,
    row_number() OVER w AS seq,
    lag(lat) OVER w AS prev_lat,
    lag(lon) OVER w AS prev_lon,
    lag(utc_time) OVER w AS prev_utc
  FROM d
  WINDOW w AS (PARTITION BY session_id ORDER BY utc_time, checkin_id, lat, lon)
),
legs AS (
  SELECT *, 2 * 6371.0 * atan2(sqrt((pow(sin((radians(lat) - radians(prev_lat)) / 2), 2) + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2))), sqrt(greatest(0.0, 1 - (pow(sin((radians(lat) - radians(prev_lat)) / 2), 2) + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2))))) AS leg_km FROM o
),
dist AS (
  SELECT session_id, count(*) AS n_checkins, coalesce(sum(leg_km), 0.0) AS distance_km
  FROM legs GROUP BY session_id HAVING count(*) >= 4
),
pts AS (
  SELECT DISTINCT lat, lon FROM checkins WHERE lat IS NOT NULL AND lon IS NOT NULL
),
pairs AS (
  SELECT p.lat, p.lon, c.city_ord, c.city, c.country, c.city_lat, c.city_lon,
         2 * 6371.0 * atan2(sqrt((pow(sin((radians(c.city_lat) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(c.city_lat)) * pow(sin((radians(c.city_lon) - radians(p.lon)) / 2), 2))), sqrt(greatest(0.0, 1 - (pow(sin((radians(c.city_lat) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(c.city_lat)) * pow(sin((radians(c.city_lon) - radians(p.lon)) / 2), 2))))) AS dist_km
  FROM pts p CROSS JOIN cities c
),
best AS (
  SELECT lat, lon, city_ord, city, country, city_lat, city_lon, dist_km FROM (
    SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY dist_km, city_ord) AS rn FROM pairs
  ) WHERE rn = 1
),
lc AS (
  SELECT l.session_id, b.city_ord AS to_city_ord, pb.city_ord AS from_city_ord
  FROM legs l JOIN best b ON l.lat = b.lat AND l.lon = b.lon
  JOIN best pb ON l.prev_lat = pb.lat AND l.prev_lon = pb.lon
  WHERE l.seq > 1
)
SELECT from_city_ord, to_city_ord, count(*) AS n_moves, count(DISTINCT session_id) AS n_sessions
FROM lc WHERE from_city_ord <> to_city_ord GROUP BY 1, 2
