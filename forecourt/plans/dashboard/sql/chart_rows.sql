SELECT *
FROM (
    SELECT
        $canonical_model(car_model) AS car_model, $plain_year(year) AS year, $plain_number(price) AS price,
        state, variant
    FROM staging_listings
)
WHERE year IS NOT NULL
