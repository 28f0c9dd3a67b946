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
g AS (
  SELECT session_id, seq, CAST(date_diff('second', prev_utc, utc_time) AS BIGINT) AS gap_s, leg_km FROM legs WHERE seq > 1
)
SELECT session_id, seq, gap_s, leg_km, CASE WHEN gap_s <> 0 THEN leg_km / (gap_s / 3600.0) END AS kmh
FROM g WHERE leg_km > 0 AND (gap_s = 0 OR leg_km / (gap_s / 3600.0) > 1000)
