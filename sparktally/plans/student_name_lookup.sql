-- Each request's roster name on a trimmed, case-insensitive id.
WITH directory AS (
  SELECT lower(regexp_replace(student_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS k,
         min(CASE WHEN NOT regexp_full_match(name, '[\s\p{Z}\x0b\x1c-\x1f]*') THEN name END) AS name
  FROM roster WHERE student_id IS NOT NULL GROUP BY 1
)
SELECT r.request_id, r.student_id, d.name, d.name IS NOT NULL AS found
FROM roster_requests r LEFT JOIN directory d ON lower(regexp_replace(r.student_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = d.k
