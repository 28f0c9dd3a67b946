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
kc AS (SELECT k.*, b.city_ord, b.city, b.country, b.dist_km, b.city_lat, b.city_lon FROM checkins k JOIN best b ON k.lat = b.lat AND k.lon = b.lon),
d AS (
  SELECT city_ord, CAST(utc_time + to_minutes(CAST(tz_offset_min AS BIGINT)) AS DATE) AS local_date, count(*) AS n
  FROM kc WHERE utc_time IS NOT NULL AND tz_offset_min IS NOT NULL GROUP BY ALL
),
days AS (
  SELECT city_ord, CAST(unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY)) AS DATE) AS local_date FROM d GROUP BY city_ord
),
filled AS (SELECT city_ord, local_date, coalesce(n, 0) AS n_checkins FROM days LEFT JOIN d USING (city_ord, local_date)),
u AS (SELECT city_ord, dayofweek(local_date) AS wd, median(n_checkins) AS usual FROM filled GROUP BY ALL),
s AS (
  SELECT city_ord, wd, usual, median(abs(n_checkins - usual)) AS spread
  FROM filled f JOIN u USING (city_ord) WHERE wd = dayofweek(local_date) GROUP BY ALL
)
SELECT city_ord, local_date, n_checkins, usual, spread
FROM filled JOIN s USING (city_ord)
WHERE wd = dayofweek(local_date) AND abs(n_checkins - usual) > 5 * greatest(spread, 1)
