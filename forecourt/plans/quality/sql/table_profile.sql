SELECT
    '$1' AS table_name,
    described.column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE 'array<string>'
    END AS data_type,
    count(cells.column_name) AS row_count,
    count(cell) AS non_null,
    if(column_type = 'VARCHAR', count(*) FILTER (cell = ''), NULL) AS empty_text,
    if(column_type = 'VARCHAR', count(*) FILTER (cell IN ('None', 'nan', 'NaN')), NULL) AS null_words,
    if(column_type = 'VARCHAR', max(length(cell)), NULL)::INTEGER AS max_length
FROM (DESCRIBE $1) AS described
LEFT JOIN (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM $1) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
) AS cells ON described.column_name = cells.column_name
GROUP BY described.column_name, column_type
