-- Rows per rating value with its label.
SELECT rate, CASE WHEN rate = 1 THEN 'first' WHEN rate = 2 THEN 'second' ELSE 'other' END AS label,
       CAST(count(*) AS BIGINT) AS n
FROM ratings GROUP BY rate
