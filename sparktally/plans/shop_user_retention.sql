WITH parts AS (
  SELECT string_split(CASE WHEN line = '' THEN 'x' ELSE rtrim(line, '_') END, '_') AS f FROM action_lines
), weeks AS (
  SELECT DISTINCT f[2] AS user, date_trunc('week', try_cast(f[1] AS DATE))::DATE AS week
  FROM parts WHERE len(f) >= 2 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[1] AS DATE) IS NOT NULL
), cohorts AS (
  SELECT user, min(week) AS cohort_week FROM weeks GROUP BY user
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week, week, any_value(cohort_users) AS cohort_users, count(*) AS active_users, count(*) / any_value(cohort_users) AS rate
FROM weeks JOIN cohorts USING (user) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week
