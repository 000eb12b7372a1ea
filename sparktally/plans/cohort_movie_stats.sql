-- Mean rating and count per movie among male viewers, count above fifty.
SELECT r.movie_id, avg(r.rate) AS avg_rate, CAST(count(*) AS BIGINT) AS n
FROM ratings r JOIN viewers v ON r.user_id = v.user_id WHERE v.sex = 'M' GROUP BY r.movie_id HAVING count(*) > 50
