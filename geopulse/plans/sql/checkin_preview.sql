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
first AS (
  SELECT checkin_id, user_id, session_id, utc_time, tz_offset_min, lat, lon FROM checkins WHERE utc_time IS NOT NULL
  ORDER BY utc_time ASC NULLS LAST, checkin_id ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY utc_time ASC NULLS LAST, checkin_id ASC NULLS LAST, f.lat ASC NULLS LAST, f.lon ASC NULLS LAST) AS INTEGER) AS rank,
  checkin_id, user_id, session_id, utc_time, (utc_time + to_minutes(CAST(tz_offset_min AS BIGINT))) AS local_time, b.city, b.country
FROM first f LEFT JOIN best b ON f.lat = b.lat AND f.lon = b.lon
