WITH docs AS (
  SELECT path, regexp_extract_all(body, '[^ \t\n\r\f]+') AS words FROM doc_files
), totals AS (
  SELECT count(*) AS n_docs, sum(len(words)) / count(*) AS mean_words FROM docs
), asked AS (
  SELECT DISTINCT query, unnest(string_split(query, ' ')) AS word
  FROM (VALUES ('river stone'), ('Lumen'), ('数据 光 naïve'), ('the quiet harbor')) AS t(query)
), entries AS (
  SELECT path, word, count(*) AS f, any_value(len) AS len
  FROM (SELECT path, len(words) AS len, unnest(words) AS word FROM docs) GROUP BY path, word
), held AS (
  SELECT word, count(*) AS d FROM entries GROUP BY word
), scores AS (
  SELECT query, path, round(sum(ln(1 + (n_docs - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len / mean_words))), 6) AS score
  FROM asked JOIN entries USING (word) JOIN held USING (word) CROSS JOIN totals GROUP BY query, path
)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, path)::INTEGER AS rank, path, score
FROM scores QUALIFY rank <= 10
