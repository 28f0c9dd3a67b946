WITH pts AS (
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
d AS (
  SELECT DISTINCT c.*, b.city_ord, b.city FROM checkins c JOIN best b ON c.lat = b.lat AND c.lon = b.lon
  WHERE session_id IS NOT NULL AND utc_time IS NOT NULL
),
o AS (
  SELECT *, row_number() OVER w AS seq, lag(city_ord) OVER w AS before FROM d
  WINDOW w AS (PARTITION BY session_id ORDER BY utc_time, checkin_id, d.lat, d.lon)
),
n AS (
  SELECT *, sum(CASE WHEN before IS DISTINCT FROM city_ord THEN 1 ELSE 0 END) OVER (PARTITION BY session_id ORDER BY seq) AS stay_no FROM o
),
s AS (
  SELECT session_id, CAST(stay_no AS BIGINT) AS stay_no, city_ord, city, min(utc_time) AS arrived_utc, max(utc_time) AS last_utc, count(*) AS n_checkins
  FROM n GROUP BY ALL
),
e AS (SELECT *, coalesce(lead(arrived_utc) OVER (PARTITION BY session_id ORDER BY stay_no), last_utc) AS left_utc FROM s),
sizes AS (
  SELECT t.city_ord, t.city, t.instant, count(DISTINCT e.session_id) AS n
  FROM (SELECT DISTINCT city_ord, city, arrived_utc AS instant FROM e) t
  JOIN e ON e.city_ord = t.city_ord AND t.instant BETWEEN e.arrived_utc AND e.left_utc
  GROUP BY ALL
)
SELECT city_ord, city, max(n) AS peak_sessions, arg_min(instant, (-n, instant)) AS peak_utc FROM sizes GROUP BY ALL
