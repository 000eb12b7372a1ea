-- Typed records of action lines with exactly thirteen fields.
WITH split AS (
  SELECT file_name, line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, '_') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, '_'), '_') END AS f FROM action_lines
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS action_date,
       CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS user_id, f[3] AS session_id, CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS page_id,
       CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS action_time,
       NULLIF(f[6], 'null') AS search_keyword, NULLIF(f[7], '-1') AS click_category, NULLIF(f[8], '-1') AS click_product,
       CASE WHEN f[9] <> 'null' THEN CASE WHEN f[9] = '' THEN [''] WHEN rtrim(f[9], ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(f[9], ','), ',') END END AS order_categories, CASE WHEN f[10] <> 'null' THEN CASE WHEN f[10] = '' THEN [''] WHEN rtrim(f[10], ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(f[10], ','), ',') END END AS order_products,
       CASE WHEN f[11] <> 'null' THEN CASE WHEN f[11] = '' THEN [''] WHEN rtrim(f[11], ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(f[11], ','), ',') END END AS pay_categories, CASE WHEN f[12] <> 'null' THEN CASE WHEN f[12] = '' THEN [''] WHEN rtrim(f[12], ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(f[12], ','), ',') END END AS pay_products, f[13] AS city_id
FROM split WHERE len(f) = 13
