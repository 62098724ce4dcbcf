WITH
    elements AS (
        SELECT listing_id, unnest(json_extract(if(json_valid(image), image, NULL), '$[*]')) AS element
        FROM staging_listings
    ),
    staged AS (
        SELECT listing_id, element ->> '$' AS image_url FROM elements WHERE json_type(element) = 'VARCHAR'
        UNION
        SELECT listing_id, image FROM staging_listings WHERE starts_with(image, 'https://')
    )
SELECT *, false AS is_new FROM listing_images
UNION ALL
SELECT *, true
FROM staged ANTI JOIN listing_images USING (listing_id, image_url)
WHERE listing_id IS NOT NULL AND length(image_url) BETWEEN 1 AND 255
