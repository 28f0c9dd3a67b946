WITH lex AS (
  SELECT word, CAST(max(p) AS INTEGER) AS polarity FROM (
    SELECT word, -1 AS p FROM negative_words UNION ALL SELECT word, 1 AS p FROM positive_words
  ) WHERE word IS NOT NULL GROUP BY word
) SELECT word, polarity FROM lex
