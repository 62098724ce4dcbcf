WITH live AS (SELECT * FROM listing_images SEMI JOIN prod_listings USING (listing_id))
SELECT *, image_url IN (SELECT image_url FROM live) AS shared_with_live
FROM listing_images ANTI JOIN prod_listings USING (listing_id)
