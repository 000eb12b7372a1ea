WITH parts AS (
  SELECT DISTINCT file_name, line_no, string_split(CASE WHEN line = '' THEN 'x' ELSE rtrim(line, chr(9)) END, chr(9)) AS f FROM flow_lines
), usage AS (
  SELECT f[2] AS phone, date_trunc('month', epoch_ms(f[1]::BIGINT))::DATE AS month, f[1]::BIGINT AS ms, file_name, line_no, f[9]::BIGINT + f[10]::BIGINT AS bytes
  FROM parts WHERE len(f) = 11 AND regexp_full_match(f[9], '-?[0-9]+') AND regexp_full_match(f[10], '-?[0-9]+') AND regexp_full_match(f[1], '[0-9]{1,14}')
), running AS (
  SELECT *, sum(bytes) OVER (PARTITION BY phone, month ORDER BY ms, file_name, line_no ROWS UNBOUNDED PRECEDING)::BIGINT AS used,
    sum(bytes) OVER (PARTITION BY phone, month)::BIGINT AS month_bytes FROM usage
)
SELECT phone, month, epoch_ms(ms) AS crossed_at, used AS used_bytes, month_bytes FROM running WHERE used > 5000000
QUALIFY row_number() OVER (PARTITION BY phone, month ORDER BY ms, file_name, line_no) = 1
