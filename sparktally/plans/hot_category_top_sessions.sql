-- Ten sessions with most clicks for each of the ten hot categories.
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
), funnel AS (
  SELECT category, CAST(count(*) FILTER (WHERE stage = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE stage = 'order') AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE stage = 'pay') AS BIGINT) AS payments
  FROM contributions GROUP BY category
), hot AS (
  SELECT category FROM funnel ORDER BY clicks DESC, orders DESC, payments DESC, category LIMIT 10
), sessions AS (
  SELECT category, f[3] AS session_id, CAST(count(*) AS BIGINT) AS clicks
  FROM contributions WHERE stage = 'click' AND category IN (SELECT category FROM hot)
  GROUP BY category, f[3]
), ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY clicks DESC, session_id) AS INTEGER) AS rank,
         session_id, clicks
  FROM sessions
)
SELECT category, rank, session_id, clicks FROM ranked WHERE rank <= 10
