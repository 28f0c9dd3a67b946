SELECT CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS total_chars, count(*) AS n_lines FROM checkin_lines
