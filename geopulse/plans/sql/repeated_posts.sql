SELECT epoch_s, screen_name, place_name, text, n_copies FROM (
  SELECT epoch_s, country_name, country_code, place_type, place_name, lang, user_name, screen_name, tz_offset_min,
         n_friends, text, lat, lon, count(*) AS n_copies
  FROM tweets GROUP BY ALL
) WHERE n_copies >= 2
