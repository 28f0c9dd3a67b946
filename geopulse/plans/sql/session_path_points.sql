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
  WINDOW w AS (PARTITION BY session_id ORDER BY utc_time, checkin_id, lat, lon, user_id)
),
legs AS (
  SELECT *, 2 * 6371.0 * atan2(sqrt((pow(sin((radians(lat) - radians(prev_lat)) / 2), 2) + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2))), sqrt(greatest(0.0, 1 - (pow(sin((radians(lat) - radians(prev_lat)) / 2), 2) + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2))))) AS leg_km FROM o
)
SELECT session_id, seq, user_id, checkin_id, utc_time, lat, lon,
  coalesce(sum(leg_km) OVER (PARTITION BY session_id ORDER BY seq), 0.0) AS km_so_far,
  coalesce(sum(leg_km) OVER (PARTITION BY session_id), 0.0) AS session_km
FROM legs QUALIFY count(*) OVER (PARTITION BY session_id) >= 4
