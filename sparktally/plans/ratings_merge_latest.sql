-- One current rating per viewer and movie: latest rated_at, then greatest rate.
SELECT user_id, movie_id, rate, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rate DESC NULLS LAST) AS rn
  FROM ratings) WHERE rn = 1
