-- Single-space token counts over all document lines, empty tokens included.
WITH lines AS (
  SELECT unnest(CASE WHEN body = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END) AS line
  FROM doc_files
), tokens AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines
)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM tokens GROUP BY word
