-- Rated movies, rating rows and mean rating per genre.
WITH per_movie AS (
  SELECT movie_id, count(*) AS n, sum(rate) AS s, count(rate) AS c FROM ratings GROUP BY movie_id
), genres AS (
  SELECT DISTINCT movie_id, unnest(CASE WHEN genres = '' THEN ['']
                                        WHEN rtrim(genres, '|') = '' THEN []::VARCHAR[]
                                        ELSE string_split(rtrim(genres, '|'), '|') END) AS genre
  FROM movies
)
SELECT g.genre, CAST(count(*) AS BIGINT) AS movies, CAST(sum(p.n) AS BIGINT) AS n,
       sum(p.s) / sum(p.c) AS avg_rate
FROM per_movie p JOIN genres g ON p.movie_id = g.movie_id
GROUP BY g.genre
