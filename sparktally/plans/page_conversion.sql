WITH parts AS (
  SELECT DISTINCT file_name, line_no, string_split(CASE WHEN line = '' THEN 'x' ELSE rtrim(line, '_') END, '_') AS f FROM action_lines
), views AS (
  SELECT f[3] AS session, f[4] AS page, f[5] AS time, file_name, line_no FROM parts WHERE len(f) >= 5
), hops AS (
  SELECT page, lead(page) OVER (PARTITION BY session ORDER BY time, file_name, line_no) AS next FROM views
), totals AS (
  SELECT page, count(*) AS views FROM views GROUP BY page
)
SELECT page AS from_page, next AS to_page, count(*) AS hops, any_value(views) AS views, count(*) / any_value(views) AS rate
FROM hops JOIN totals USING (page) WHERE next IS NOT NULL GROUP BY page, next
