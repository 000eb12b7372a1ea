WITH valid AS (
  SELECT * FROM cell_changes
  WHERE family IN ('info', 'score') AND op IN ('put', 'delete') AND NOT (op = 'put' AND value IS NULL)
), per_cell AS (
  SELECT row_key, family, qualifier, max(seq) FILTER (WHERE op = 'delete') AS d, max(seq) FILTER (WHERE op = 'put') AS seq,
    arg_max(value, (seq, value)) FILTER (WHERE op = 'put') AS value
  FROM valid GROUP BY row_key, family, qualifier
), live AS (
  SELECT * FROM per_cell WHERE seq IS NOT NULL AND (d IS NULL OR seq > d)
), scores AS (
  SELECT c.value AS class, s.qualifier AS course, s.row_key, s.value::BIGINT AS score
  FROM live s JOIN live c ON c.row_key = s.row_key AND c.family = 'info' AND c.qualifier = 'class'
  WHERE s.family = 'score' AND regexp_full_match(s.value, '[0-9]{1,9}')
)
SELECT class, course, count(*) AS students, avg(score) AS mean_score, max(score) AS best_score, arg_min(row_key, (-score, row_key)) AS best_student
FROM scores GROUP BY class, course
