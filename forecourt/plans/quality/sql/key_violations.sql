WITH key_values (rule_name, parts) AS (
    SELECT 'prod_listing', [listing_id] FROM prod_listings
    UNION ALL SELECT 'prod_listing_day', [listing_id, dim_processing_date::VARCHAR] FROM prod_listings
    UNION ALL SELECT 'recent', [listing_id] FROM recent_listings
    UNION ALL SELECT 'images', [listing_id, image_url] FROM listing_images
    UNION ALL SELECT 'audit', [batch_id, job_name] FROM batch_log
)
SELECT
    rule_name, parts[1] AS key_1, parts[2] AS key_2, count(*) AS row_count,
    if(list_count(parts) < len(parts), 'null_key', 'duplicate') AS problem
FROM key_values
GROUP BY rule_name, parts
HAVING row_count > 1 OR problem = 'null_key'
