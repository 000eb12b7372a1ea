-- Rating count and two-decimal mean per movie and viewer age.
SELECT r.movie_id, v.age, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(r.rate) > 0 THEN CAST(CAST((sum(r.rate) * 200 + count(r.rate)) // (count(r.rate) * 2) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) END AS avg_rate
FROM ratings r JOIN viewers v ON r.user_id = v.user_id GROUP BY r.movie_id, v.age
