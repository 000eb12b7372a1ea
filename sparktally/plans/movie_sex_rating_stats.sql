-- Rating count and mean per movie and stored sex.
SELECT r.movie_id, v.sex, CAST(count(*) AS BIGINT) AS n, avg(r.rate) AS avg_rate
FROM ratings r JOIN viewers v ON r.user_id = v.user_id GROUP BY r.movie_id, v.sex
