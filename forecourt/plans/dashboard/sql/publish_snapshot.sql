SELECT * FROM staging_listings
