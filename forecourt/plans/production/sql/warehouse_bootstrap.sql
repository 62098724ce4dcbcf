WITH sizes (table_name, row_count) AS (
    SELECT 'daily_sink', count(*) FROM daily_sink
    UNION ALL SELECT 'staging_listings', count(*) FROM staging_listings
    UNION ALL SELECT 'prod_listings', count(*) FROM prod_listings
    UNION ALL SELECT 'recent_listings', count(*) FROM recent_listings
    UNION ALL SELECT 'listing_images', count(*) FROM listing_images
    UNION ALL SELECT 'batch_log', count(*) FROM batch_log
)
SELECT
    table_name,
    ordinal_position::INTEGER AS column_no,
    column_name,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS data_type,
    row_count
FROM sizes JOIN information_schema.columns USING (table_name)
