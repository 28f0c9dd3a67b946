SELECT checkin_id, user_id, session_id, utc_time, tz_offset_min, lat, lon, (utc_time + to_minutes(CAST(tz_offset_min AS BIGINT))) AS local_time
FROM checkins
