-- Ten viewers with most ratings within each of M and F.
WITH c AS (
  SELECT v.sex, r.user_id, CAST(count(*) AS BIGINT) AS n FROM ratings r JOIN viewers v ON r.user_id = v.user_id WHERE v.sex IN ('M', 'F') GROUP BY v.sex, r.user_id
), ranked AS (
  SELECT sex, CAST(row_number() OVER (PARTITION BY sex ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n FROM c
)
SELECT * FROM ranked WHERE rank <= 10
