SELECT * FROM listing_images QUALIFY count(*) OVER (PARTITION BY image_url) <= 20
