WITH kept AS (
    SELECT * FROM prod_listings
    QUALIFY listing_id IS NULL OR coalesce(
        max(dim_processing_date) OVER (PARTITION BY listing_id) >= max(dim_processing_date) OVER () - 90, true)
), seen (moment, table_name, listing_id, day) AS (
    SELECT 'before', 'recent_listings', listing_id, extracted_date FROM recent_listings
    UNION ALL SELECT 'before', 'prod_listings', listing_id, dim_processing_date FROM prod_listings
    UNION ALL SELECT 'before', 'listing_images', listing_id, NULL FROM listing_images
    UNION ALL SELECT 'after', 'daily_sink', listing_id, extracted_date::DATE FROM daily_sink
    UNION ALL SELECT 'after', 'recent_listings', listing_id, extracted_date FROM $roll_recent_listings
    UNION ALL SELECT 'after', 'prod_listings', listing_id, dim_processing_date FROM kept
    UNION ALL SELECT 'after', 'listing_images', listing_id, NULL FROM listing_images SEMI JOIN kept USING (listing_id)
)
SELECT moment, table_name, count(seen.moment) AS row_count, count(DISTINCT listing_id) AS listings,
    min(day) AS first_day, max(day) AS last_day
FROM (
    SELECT moment, unnest(['daily_sink', 'recent_listings', 'prod_listings', 'listing_images']) AS table_name
    FROM (VALUES ('before'), ('after')) AS moments (moment)
)
LEFT JOIN seen USING (moment, table_name)
GROUP BY moment, table_name
