-- Movie 1's mean rating per viewer age, rounded half up to two decimals.
SELECT v.age, CASE WHEN count(r.rate) > 0 THEN CAST(CAST((sum(r.rate) * 200 + count(r.rate)) // (count(r.rate) * 2) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) END AS avg_rate
FROM ratings r JOIN viewers v ON r.user_id = v.user_id WHERE r.movie_id = 1 GROUP BY v.age
