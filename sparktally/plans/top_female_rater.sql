-- The female viewer with most ratings.
SELECT r.user_id, CAST(count(*) AS BIGINT) AS n FROM ratings r JOIN viewers v ON r.user_id = v.user_id WHERE v.sex = 'F'
GROUP BY r.user_id ORDER BY n DESC, r.user_id LIMIT 1
