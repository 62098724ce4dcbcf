SELECT
    listing_id, lower(car_model) AS car_model, state, processing_date::DATE AS day, $positive_amount(price) AS amount
FROM staging_listings
