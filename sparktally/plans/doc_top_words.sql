-- Three most frequent whitespace tokens per document.
WITH tokens AS (
  SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(list_filter(regexp_split_to_array(body, '[ \t\n\r\f]+'), lambda t: t <> '')) AS word FROM doc_files
), counts AS (
  SELECT doc, word, CAST(count(*) AS BIGINT) AS n FROM tokens GROUP BY doc, word
), ranked AS (
  SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM counts
)
SELECT doc, rank, word, n FROM ranked WHERE rank <= 3
