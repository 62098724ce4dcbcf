SELECT period_start, car_model, state, count(*) AS listings, count(price) AS priced, avg(price) AS mean_price
FROM (
    SELECT
        processing_date::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS period_start,
        $canonical_model(car_model) AS car_model,
        state,
        $plain_number(price) AS price
    FROM staging_listings
)
GROUP BY ALL
