SELECT
    $canonical_model(car_model) AS car_model,
    count(*) FILTER (is_loaded) AS loaded_rows,
    count(*) AS snapshot_rows,
    count(DISTINCT (listing_id, price)) AS prod_rows,
    avg($plain_number(price)) AS mean_price
FROM (
    SELECT listing_id, car_model, price, false AS is_loaded FROM staging_listings
    UNION ALL
    SELECT listing_id, car_model, price, true FROM $lake_to_staging
)
GROUP BY 1
