-- Three most-clicked ads per province and city, best first.
WITH split AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM ad_lines
), clicks AS (
  SELECT f[2] AS province, f[3] AS city, f[4] AS user_id, f[5] AS ad FROM split WHERE len(f) >= 5
), counts AS (
  SELECT province, city, ad, CAST(count(*) AS BIGINT) AS n FROM clicks GROUP BY province, city, ad
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY province, city ORDER BY n DESC, ad) AS r FROM counts
)
SELECT province, city, list({'ad': ad, 'n': n} ORDER BY r) AS ads FROM ranked WHERE r <= 3 GROUP BY province, city
