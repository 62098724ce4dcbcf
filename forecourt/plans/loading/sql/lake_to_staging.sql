SELECT * EXCLUDE (file_path, fate), TIMESTAMP '2025-03-15 01:00:00' AS processing_date
FROM $fitted_lake_rows
WHERE fate = 'loaded'
