-- Rating rows per movie and rate value.
SELECT movie_id, rate, CAST(count(*) AS BIGINT) AS n FROM ratings GROUP BY movie_id, rate
