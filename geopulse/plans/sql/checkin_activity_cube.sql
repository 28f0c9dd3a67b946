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
r AS (
  SELECT b.country, trim(category, ' ') AS category,
    CAST(date_trunc('month', utc_time + to_minutes(tz_offset_min)) AS DATE) AS local_month, user_id, session_id
  FROM checkins c LEFT JOIN best b ON c.lat = b.lat AND c.lon = b.lon
)
SELECT grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category, grouping(local_month) = 0 AS by_month,
  country, category, local_month, count(*) AS n_checkins, count(DISTINCT user_id) AS n_users, count(DISTINCT session_id) AS n_sessions
FROM r GROUP BY CUBE (country, category, local_month)
