-- Typed records of well-formed traffic lines.
WITH split AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM flow_lines
)
SELECT file_name, line_no, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN make_timestamp(CAST(f[1] AS BIGINT) * 1000) END AS report_time, f[2] AS phone, f[3] AS ap_mac, f[4] AS client_ip,
       f[5] AS host, f[6] AS site_type, CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN CAST(f[7] AS BIGINT) END AS up_packets, CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN CAST(f[8] AS BIGINT) END AS down_packets,
       CAST(f[9] AS BIGINT) AS up_bytes, CAST(f[10] AS BIGINT) AS down_bytes, f[11] AS status
FROM split
WHERE len(f) = 11 AND regexp_full_match(f[9], '-?[0-9]+') AND regexp_full_match(f[10], '-?[0-9]+')
