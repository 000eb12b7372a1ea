-- Newest live values of the requested cells.
WITH valid AS (
  SELECT * FROM cell_changes
  WHERE family IN ('info', 'score') AND op IN ('put', 'delete') AND NOT (op = 'put' AND value IS NULL)
), per_cell AS (
  SELECT row_key, family, qualifier,
         max(seq) FILTER (WHERE op = 'delete') AS d,
         arg_max(value, (seq, value)) FILTER (WHERE op = 'put') AS value,
         max(seq) FILTER (WHERE op = 'put') AS seq
  FROM valid GROUP BY row_key, family, qualifier
), scanned AS (
  SELECT row_key, family, qualifier, value, seq FROM per_cell WHERE seq IS NOT NULL AND (d IS NULL OR seq > d)
)
SELECT * FROM scanned WHERE (row_key, family, qualifier) IN (
  ('stu0000000001', 'info', 'class'), ('stu0000000001', 'score', 'programming'),
  ('stu0000000002', 'info', 'name'), ('stu0000000002', 'score', 'Programming'), ('nosuchrow', 'info', 'class'))
