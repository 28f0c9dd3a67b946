SELECT CAST(row_number() OVER (ORDER BY local_time) AS INTEGER) AS rank, local_time FROM (
  SELECT (utc_time + to_minutes(CAST(tz_offset_min AS BIGINT))) AS local_time FROM checkins WHERE utc_time IS NOT NULL AND tz_offset_min IS NOT NULL
  ORDER BY local_time LIMIT 50
)
