SELECT listing_id, image_url, last_seen
FROM listing_images
JOIN (SELECT listing_id, max(dim_processing_date) AS last_seen FROM prod_listings GROUP BY ALL) USING (listing_id)
WHERE last_seen IS NULL OR last_seen >= (SELECT max(dim_processing_date) - 90 FROM prod_listings)
