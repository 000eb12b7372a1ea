WITH valid AS (
  SELECT * FROM cell_changes
  WHERE family IN ('info', 'score') AND op IN ('put', 'delete') AND NOT (op = 'put' AND value IS NULL)
), states AS (
  SELECT 'new' AS state, * FROM valid
  UNION ALL SELECT 'old', * FROM valid WHERE seq <= (SELECT max(seq) // 2 FROM cell_changes)
), per_cell AS (
  SELECT state, row_key, family, qualifier, max(seq) FILTER (WHERE op = 'delete') AS d, max(seq) FILTER (WHERE op = 'put') AS seq,
    arg_max(value, (seq, value)) FILTER (WHERE op = 'put') AS value
  FROM states GROUP BY state, row_key, family, qualifier
), live AS (
  SELECT * FROM per_cell WHERE seq IS NOT NULL AND (d IS NULL OR seq > d)
)
SELECT row_key, family, qualifier,
  CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed' ELSE 'changed' END AS change, o.value AS old_value, n.value AS new_value
FROM (SELECT * FROM live WHERE state = 'old') o FULL JOIN (SELECT * FROM live WHERE state = 'new') n USING (row_key, family, qualifier)
WHERE o.value IS DISTINCT FROM n.value
