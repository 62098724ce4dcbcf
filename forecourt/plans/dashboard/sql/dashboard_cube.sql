SELECT
    dim_car_model, dim_state, fct_year,
    count(*) AS cars,
    count(DISTINCT listing_id) AS listings,
    avg(fct_price::DOUBLE) AS mean_price,
    stddev_samp(fct_price) AS std_price,
    min(fct_price)::BIGINT AS min_price,
    max(fct_price)::BIGINT AS max_price
FROM prod_listings
WHERE dim_car_model IS NOT NULL AND dim_state IS NOT NULL AND fct_year IS NOT NULL AND fct_price IS NOT NULL
GROUP BY CUBE (dim_car_model, dim_state, fct_year)
HAVING cars > 0
