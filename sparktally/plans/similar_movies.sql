WITH latest AS (
  SELECT user_id, movie_id, rate FROM ratings
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rate DESC NULLS LAST) = 1
), fans AS (
  SELECT user_id, movie_id FROM latest WHERE rate >= 4 AND movie_id IN (SELECT movie_id FROM movies)
), sizes AS (
  SELECT movie_id, count(*) AS n FROM fans GROUP BY movie_id
), pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS shared
  FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 10
)
SELECT p.movie_id, row_number() OVER (PARTITION BY p.movie_id ORDER BY shared / (x.n + y.n - shared) DESC, p.similar_id)::INTEGER AS rank,
  p.similar_id, movie_name AS similar_name, shared, shared / (x.n + y.n - shared) AS similarity
FROM pairs p JOIN sizes x ON x.movie_id = p.movie_id JOIN sizes y ON y.movie_id = p.similar_id JOIN movies m ON m.movie_id = p.similar_id
QUALIFY rank <= 10
