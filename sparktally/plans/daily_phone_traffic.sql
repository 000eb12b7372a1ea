-- Up, down and total bytes per phone and UTC day of the report time.
WITH split AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM flow_lines
), checked AS (
  SELECT file_name, line_no, f, CAST(len(f) AS INTEGER) AS n_fields,
         CASE WHEN len(f) <> 11 THEN 'field_count'
              WHEN regexp_full_match(f[9], '-?[0-9]+') AND regexp_full_match(f[10], '-?[0-9]+') THEN 'ok'
              ELSE 'bad_number' END AS status
  FROM split
), ok AS (
  SELECT f, CAST(f[9] AS BIGINT) AS up, CAST(f[10] AS BIGINT) AS down FROM checked WHERE status = 'ok'
)
SELECT f[2] AS phone, DATE '1970-01-01' + CAST(floor(CAST(f[1] AS BIGINT) / 86400000) AS INTEGER) AS day,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM ok WHERE regexp_full_match(f[1], '-?[0-9]+')
GROUP BY 1, 2
