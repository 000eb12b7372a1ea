WITH ad_parts AS (
  SELECT DISTINCT file_name, line_no, string_split(CASE WHEN line = '' THEN 'x' ELSE rtrim(line, ' ') END, ' ') AS f FROM ad_lines
), clicks AS (
  SELECT f[4] AS user, f[5] AS ad, f[1]::BIGINT AS ms FROM ad_parts WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]{1,14}')
), action_parts AS (
  SELECT DISTINCT file_name, line_no, string_split(CASE WHEN line = '' THEN 'x' ELSE rtrim(line, '_') END, '_') AS f FROM action_lines
), payments AS (
  SELECT file_name, line_no, f[2] AS user, epoch_ms(try_cast(f[5] AS TIMESTAMP)) AS ms FROM action_parts
  WHERE len(f) >= 11 AND f[7] = '-1' AND f[9] = 'null' AND f[11] <> 'null'
    AND regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(f[5] AS TIMESTAMP) IS NOT NULL
), credited AS (
  SELECT p.user, c.ad FROM payments p JOIN clicks c ON c.user = p.user AND c.ms BETWEEN p.ms - 604800000 AND p.ms
  QUALIFY row_number() OVER (PARTITION BY p.file_name, p.line_no ORDER BY c.ms DESC, c.ad DESC) = 1
)
SELECT ad, count(*) AS clicks, coalesce(any_value(n), 0) AS payments, coalesce(any_value(buyers), 0) AS buyers
FROM clicks LEFT JOIN (SELECT ad, count(*) AS n, count(DISTINCT user) AS buyers FROM credited GROUP BY ad) USING (ad) GROUP BY ad
