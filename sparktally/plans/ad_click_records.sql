-- Typed click records of lines with at least five fields.
WITH split AS (
  SELECT file_name, line_no, arrived_at,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM ad_lines
)
SELECT file_name, line_no, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN make_timestamp(CAST(f[1] AS BIGINT) * 1000) END AS event_time, f[2] AS province, f[3] AS city, f[4] AS user_id,
       f[5] AS ad, CAST(len(f) - 5 AS INTEGER) AS extra_fields, arrived_at
FROM split WHERE len(f) >= 5
