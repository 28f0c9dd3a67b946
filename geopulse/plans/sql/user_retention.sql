WITH m AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', utc_time + to_minutes(CAST(tz_offset_min AS BIGINT))) AS DATE) AS month
  FROM checkins WHERE utc_time IS NOT NULL AND tz_offset_min IS NOT NULL
),
u AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
c AS (SELECT cohort_month, count(*) AS cohort_users FROM u GROUP BY cohort_month),
months AS (
  SELECT cohort_month, cohort_users, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month FROM c
),
back AS (SELECT cohort_month, month, count(*) AS n FROM m JOIN u USING (user_id) GROUP BY ALL)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_later, coalesce(n, 0) AS n_users, cohort_users
FROM months LEFT JOIN back USING (cohort_month, month)
