-- Ten movies male viewers rate highest among those rated over fifty times, named.
WITH stats AS (
  SELECT r.movie_id, avg(r.rate) AS avg_rate, CAST(count(*) AS BIGINT) AS n
  FROM ratings r JOIN viewers v ON r.user_id = v.user_id WHERE v.sex = 'M' GROUP BY r.movie_id HAVING count(*) > 50
), best AS (
  SELECT * FROM stats ORDER BY avg_rate DESC, movie_id LIMIT 10
)
SELECT b.movie_id, m.movie_name, b.avg_rate, b.n FROM best b JOIN movies m ON b.movie_id = m.movie_id
ORDER BY b.avg_rate DESC, b.movie_id
