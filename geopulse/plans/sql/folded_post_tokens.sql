WITH x AS (SELECT epoch_s, place_name, lang, lower(regexp_replace(strip_accents(text), '[^\x00-\x7F]', '', 'g')) AS folded FROM tweets)
SELECT epoch_s, place_name, lang, folded, CASE WHEN folded IS NULL THEN NULL WHEN folded = '' THEN [''] WHEN rtrim(folded, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(folded, ' '), ' ') END AS tokens FROM x
