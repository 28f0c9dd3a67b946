SELECT token, count(*) AS count FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, chr(9)), chr(9)) END) AS token FROM checkin_lines) GROUP BY token
