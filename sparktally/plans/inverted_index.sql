-- Sorted distinct document names per word.
WITH files AS (
  SELECT regexp_extract(path, '[^/]*$') AS doc, replace(body, chr(10), ' ') AS text FROM doc_files
), tokens AS (
  SELECT doc, unnest(CASE WHEN text = '' THEN ['']
                          WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(text, ' '), ' ') END) AS word
  FROM files
), tf AS (
  SELECT word, doc, CAST(count(*) AS BIGINT) AS n FROM tokens GROUP BY word, doc
)
SELECT word, list(doc ORDER BY doc) AS docs FROM tf GROUP BY word
