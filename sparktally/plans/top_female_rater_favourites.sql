-- Everyone's mean rating of the top female rater's ten best-rated movies, by name.
WITH u AS (
  SELECT r.user_id FROM ratings r JOIN viewers v ON r.user_id = v.user_id WHERE v.sex = 'F'
  GROUP BY r.user_id ORDER BY count(*) DESC, r.user_id LIMIT 1
), picks AS (
  SELECT movie_id FROM ratings WHERE user_id IN (SELECT user_id FROM u)
  ORDER BY rate DESC NULLS LAST, movie_id LIMIT 10
), named AS (
  SELECT p.movie_id, m.movie_name FROM picks p JOIN movies m ON p.movie_id = m.movie_id
)
SELECT n.movie_name, avg(r.rate) AS avg_rate FROM named n JOIN ratings r ON r.movie_id = n.movie_id
GROUP BY n.movie_name ORDER BY n.movie_name
