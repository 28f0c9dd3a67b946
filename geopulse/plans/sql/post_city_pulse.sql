WITH pts AS (
  SELECT lat, lon FROM checkins WHERE lat IS NOT NULL AND lon IS NOT NULL
  UNION SELECT lat, lon FROM tweets WHERE lat IS NOT NULL AND lon IS NOT NULL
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
seen AS (
  SELECT city_ord, utc_time, max(checkin_id) AS checkin_id
  FROM checkins JOIN best USING (lat, lon) WHERE utc_time IS NOT NULL GROUP BY ALL
),
posts AS (
  SELECT t.epoch_s, t.screen_name, t.lat, t.lon, b.city_ord, make_timestamp(t.epoch_s * 1000000) AS posted
  FROM tweets t LEFT JOIN best b ON t.lat = b.lat AND t.lon = b.lon
)
SELECT epoch_s, screen_name, lat, lon, p.city_ord, checkin_id, utc_time AS checkin_utc,
  CAST(floor((epoch_us(posted) - epoch_us(utc_time)) / 1000000) AS BIGINT) AS age_s
FROM posts p ASOF LEFT JOIN seen s ON p.city_ord = s.city_ord AND p.posted >= s.utc_time
