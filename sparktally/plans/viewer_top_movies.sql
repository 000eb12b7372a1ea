-- Viewer 1's ten best rating rows.
SELECT CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, movie_id) AS INTEGER) AS rank, movie_id, rate
FROM ratings WHERE user_id = 1 ORDER BY rate DESC NULLS LAST, movie_id LIMIT 10
