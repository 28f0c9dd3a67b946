WITH v AS (
  SELECT checkin_id, user_id, session_id, utc_time, tz_offset_min, lat, lon, category, subcategory, count(*) AS k
  FROM checkins GROUP BY ALL
),
ids AS (SELECT checkin_id, count(*) AS nv FROM v GROUP BY checkin_id),
x AS (SELECT v.*, ids.nv FROM v JOIN ids USING (checkin_id)),
s AS (
  SELECT
    sum(CASE WHEN session_id IS NULL THEN k ELSE 0 END) AS null_session,
    sum(CASE WHEN utc_time IS NULL THEN k ELSE 0 END) AS null_time,
    sum(CASE WHEN tz_offset_min IS NULL THEN k ELSE 0 END) AS null_offset,
    sum(CASE WHEN tz_offset_min NOT BETWEEN -720 AND 840 OR tz_offset_min % 15 <> 0 THEN k ELSE 0 END) AS odd_offset,
    sum(CASE WHEN lat IS NULL OR lon IS NULL THEN k ELSE 0 END) AS null_coordinates,
    sum(CASE WHEN lat = 0 AND lon = 0 THEN k ELSE 0 END) AS zero_point,
    sum(CASE WHEN lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180 THEN k ELSE 0 END) AS out_of_range,
    sum(k - 1) AS repeated_row,
    sum(CASE WHEN nv >= 2 THEN k ELSE 0 END) AS conflicting_id
  FROM x
)
SELECT defect, CAST(n_rows AS BIGINT) AS n_rows FROM s
UNPIVOT (n_rows FOR defect IN (null_session, null_time, null_offset, odd_offset, null_coordinates, zero_point,
                               out_of_range, repeated_row, conflicting_id))
