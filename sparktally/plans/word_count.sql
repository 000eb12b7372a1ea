-- Whitespace-token counts over all document text.
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(list_filter(regexp_split_to_array(body, '[ \t\n\r\f]+'), lambda t: t <> '')) AS word FROM doc_files)
GROUP BY word
