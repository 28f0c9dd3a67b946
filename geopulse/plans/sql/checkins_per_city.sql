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
kc AS (SELECT k.*, b.city_ord, b.city, b.country, b.dist_km, b.city_lat, b.city_lon FROM checkins k JOIN best b ON k.lat = b.lat AND k.lon = b.lon)
SELECT city_ord, city, country, count(*) AS n_checkins, count(DISTINCT user_id) AS n_users FROM kc GROUP BY ALL
