-- Viewer records as info cells, one per non-null field.
SELECT * FROM (
  SELECT CAST(user_id AS VARCHAR) AS row_key, 'info' AS family, 'sex' AS qualifier, sex AS value FROM viewers
  UNION ALL SELECT CAST(user_id AS VARCHAR), 'info', 'age', CAST(age AS VARCHAR) FROM viewers
  UNION ALL SELECT CAST(user_id AS VARCHAR), 'info', 'occupation', CAST(occupation AS VARCHAR) FROM viewers
  UNION ALL SELECT CAST(user_id AS VARCHAR), 'info', 'zip', zip FROM viewers
) WHERE value IS NOT NULL
