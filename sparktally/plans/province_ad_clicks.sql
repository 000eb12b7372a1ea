-- Clicks per province and ad over raw click lines.
WITH split AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM ad_lines
), clicks AS (
  SELECT f[2] AS province, f[3] AS city, f[4] AS user_id, f[5] AS ad FROM split WHERE len(f) >= 5
)
SELECT province, ad, CAST(count(*) AS BIGINT) AS n FROM clicks GROUP BY province, ad
