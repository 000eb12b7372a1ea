-- Field count and ok/short status of every action line.
WITH split AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, '_') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, '_'), '_') END AS f
  FROM action_lines
), staged AS (
  SELECT file_name, line_no, line, f,
         CASE WHEN len(f) < 7 THEN 'short'
              WHEN f[7] <> '-1' THEN 'click'
              WHEN len(f) < 9 THEN 'short'
              WHEN f[9] <> 'null' THEN 'order'
              WHEN len(f) < 11 THEN 'short'
              WHEN f[11] <> 'null' THEN 'pay' END AS stage,
         CASE WHEN len(f) >= 9 AND f[7] = '-1' AND f[9] <> 'null' THEN f[9] ELSE f[11] END AS list
  FROM split
), contributions AS (
  SELECT file_name, line_no, f, stage,
         unnest(CASE WHEN stage = 'click' THEN [f[7]]
                     WHEN list = '' THEN ['']
                     WHEN rtrim(list, ',') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(list, ','), ',') END) AS category
  FROM staged WHERE stage IN ('click', 'order', 'pay')
)
SELECT file_name, line_no, CAST(len(f) AS INTEGER) AS n_fields,
       CASE WHEN stage = 'short' THEN 'short' ELSE 'ok' END AS status
FROM staged
