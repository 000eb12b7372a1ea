WITH deliveries AS (
  SELECT 'flow' AS log, file_name, line_no, arrived_at FROM flow_lines
  UNION ALL SELECT 'ad', file_name, line_no, arrived_at FROM ad_lines
  UNION ALL SELECT 'action', file_name, line_no, arrived_at FROM action_lines
)
SELECT log, file_name, count(*) AS deliveries, count(DISTINCT line_no) AS lines, count(*) - count(DISTINCT line_no) AS repeats,
  greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (line_no >= 1) AS missing,
  min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM deliveries GROUP BY log, file_name
