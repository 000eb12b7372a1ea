-- Normalized roster ids held by two or more rows.
SELECT lower(regexp_replace(student_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS student_key,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT name) AS BIGINT) AS n_names
FROM roster WHERE student_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
