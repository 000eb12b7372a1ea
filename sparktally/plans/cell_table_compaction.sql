-- Changes kept by compaction: newest three live puts and the last delete per cell.
WITH valid AS (
  SELECT * FROM cell_changes
  WHERE family IN ('info', 'score') AND op IN ('put', 'delete') AND NOT (op = 'put' AND value IS NULL)
), dels AS (
  SELECT row_key, family, qualifier, max(seq) AS d FROM valid WHERE op = 'delete' GROUP BY ALL
), puts AS (
  SELECT row_key, family, qualifier, seq, max(value) AS value FROM valid WHERE op = 'put' GROUP BY ALL
), live AS (
  SELECT p.* FROM puts p LEFT JOIN dels d USING (row_key, family, qualifier) WHERE d.d IS NULL OR p.seq > d.d
), ranked AS (
  SELECT row_key, family, qualifier,
         CAST(row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) AS INTEGER) AS version,
         seq, value FROM live
)
SELECT row_key, family, qualifier, value, seq, 'put' AS op FROM ranked WHERE version <= 3
UNION ALL
SELECT row_key, family, qualifier, NULL AS value, d AS seq, 'delete' AS op FROM dels
