SELECT lang, place_type, country_code, count(*) AS n_posts,
  coalesce(lang = 'en' AND place_type = 'city' AND country_code = 'US', false) AS kept
FROM tweets GROUP BY 1, 2, 3
