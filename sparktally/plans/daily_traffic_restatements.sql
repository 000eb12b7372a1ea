WITH parts AS (
  SELECT DISTINCT file_name, line_no, arrived_at::DATE AS run_date, string_split(CASE WHEN line = '' THEN 'x' ELSE rtrim(line, chr(9)) END, chr(9)) AS f FROM flow_lines
), runs AS (
  SELECT epoch_ms(f[1]::BIGINT)::DATE AS day, run_date, count(*) AS new_lines, sum(f[9]::BIGINT + f[10]::BIGINT)::BIGINT AS new_bytes
  FROM parts WHERE len(f) = 11 AND regexp_full_match(f[9], '-?[0-9]+') AND regexp_full_match(f[10], '-?[0-9]+') AND regexp_full_match(f[1], '[0-9]{1,14}')
  GROUP BY ALL
)
SELECT day, run_date, new_lines, new_bytes, sum(new_bytes) OVER (PARTITION BY day ORDER BY run_date)::BIGINT AS total_bytes FROM runs
