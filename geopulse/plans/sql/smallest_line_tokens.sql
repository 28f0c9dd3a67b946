WITH t AS (SELECT unnest(CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ' '), ' ') END) AS token FROM checkin_lines)
SELECT CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS rank, token FROM (SELECT token FROM t ORDER BY token LIMIT 50)
