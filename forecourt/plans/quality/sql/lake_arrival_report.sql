WITH
    named AS (
        SELECT *, regexp_extract(lower(file_name), '^(myvi|city|vios)_([0-9]{8})', ['model', 'day']) AS parts
        FROM $lake_file_rows
    ),
    drops AS (
        SELECT file_path, landed_at, parts.model AS file_model, try_strptime(parts.day, '%Y%m%d')::DATE AS file_date
        FROM named
    ),
    days AS (
        SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date FROM drops
    )
SELECT
    file_model,
    file_date,
    count(DISTINCT file_path) AS files,
    count(file_path) AS row_count,
    min(landed_at) AS first_landed,
    CASE WHEN files = 0 THEN 'missing' WHEN first_landed::DATE > file_date THEN 'late' ELSE 'on_time' END AS verdict
FROM (SELECT unnest(['myvi', 'city', 'vios']) AS file_model, file_date FROM days)
LEFT JOIN drops USING (file_model, file_date)
GROUP BY file_model, file_date
