SELECT
    listing_id, car_model, state, amount AS price,
    min(processing_date) OVER advert AS first_seen, processing_date AS last_seen, count(*) OVER advert AS sightings
FROM (SELECT *, $positive_amount(price) AS amount FROM staging_listings)
WHERE listing_id IS NOT NULL AND amount > 0
WINDOW advert AS (PARTITION BY listing_id)
QUALIFY row_number() OVER (advert ORDER BY processing_date DESC, amount, car_model DESC, state DESC) = 1
