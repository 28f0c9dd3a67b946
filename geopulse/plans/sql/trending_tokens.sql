WITH k AS (
  SELECT row_number() OVER () AS pid,
    CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor((epoch_s + 60 * tz_offset_min) / 86400) AS INT)) AS DATE) AS week,
    lower(regexp_replace(strip_accents(text), '[^\x00-\x7F]', '', 'g')) AS folded
  FROM tweets WHERE lang = 'en' AND place_type = 'city' AND country_code = 'US' AND tz_offset_min IS NOT NULL
),
t AS (SELECT DISTINCT pid, week, unnest(string_split(folded, ' ')) AS token FROM k),
c AS (SELECT week, token, count(*) AS n FROM t WHERE token <> '' GROUP BY ALL),
r AS (
  SELECT a.week AS week_start, a.token, a.n AS n_posts, coalesce(b.n, 0) AS n_posts_before, a.n - coalesce(b.n, 0) AS rise
  FROM c a LEFT JOIN c b ON a.token = b.token AND b.week = a.week - 7
  WHERE a.week > (SELECT min(week) FROM k)
),
o AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, token) AS rank FROM r WHERE rise > 0)
SELECT week_start, rank, token, n_posts, n_posts_before, rise FROM o WHERE rank <= 20
