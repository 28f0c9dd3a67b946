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
dr AS (SELECT DISTINCT * FROM checkins WHERE lat IS NOT NULL AND lon IS NOT NULL),
dc AS (SELECT dr.*, b.city_ord, b.city, b.country FROM dr JOIN best b ON dr.lat = b.lat AND dr.lon = b.lon),
pc AS (SELECT user_id, city_ord, city, country, count(*) AS n FROM dc GROUP BY ALL),
home AS (
  SELECT user_id, city_ord, city, country, n AS n_home, n_total FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, city_ord) AS rn,
           sum(n) OVER (PARTITION BY user_id) AS n_total FROM pc
  ) WHERE rn = 1
)
SELECT user_id, city_ord, city, country, n_home, CAST(n_total AS BIGINT) AS n_total FROM home
