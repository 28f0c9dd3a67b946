WITH lex AS (
  SELECT word, CAST(max(p) AS INTEGER) AS polarity FROM (
    SELECT word, -1 AS p FROM negative_words UNION ALL SELECT word, 1 AS p FROM positive_words
  ) WHERE word IS NOT NULL GROUP BY word
),
kept AS (
  SELECT *, row_number() OVER () AS pid FROM tweets
  WHERE lang = 'en' AND place_type = 'city' AND country_code = 'US' AND tz_offset_min IS NOT NULL
),
folded AS (
  SELECT *, lower(regexp_replace(strip_accents(text), '[^\x00-\x7F]', '', 'g')) AS folded FROM kept
),
tok AS (
  SELECT *, CASE WHEN folded IS NULL THEN NULL WHEN folded = '' THEN [''] WHEN rtrim(folded, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(folded, ' '), ' ') END AS tokens FROM folded
),
hits AS (
  SELECT pid, sum(coalesce(l.polarity, 0)) AS s
  FROM (SELECT pid, unnest(tokens) AS t FROM tok) x LEFT JOIN lex l ON l.word = x.t
  GROUP BY pid
),
pol AS (
  SELECT tok.*, CAST(coalesce(h.s, 0) AS INTEGER) AS score, CAST(sign(coalesce(h.s, 0)) AS INTEGER) AS polarity,
         DATE '1970-01-01' + CAST(floor((epoch_s + 60 * tz_offset_min) / 86400.0) AS INTEGER) AS local_date
  FROM tok LEFT JOIN hits h ON h.pid = tok.pid
)
SELECT place_name, local_date, CAST(sum(polarity) AS BIGINT) AS polarity_sum, count(*) AS n_posts
FROM pol GROUP BY 1, 2
