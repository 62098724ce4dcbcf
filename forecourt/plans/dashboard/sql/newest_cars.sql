SELECT
    dim_car_model,
    (row_number() OVER newest_first)::INTEGER AS row_no,
    listing_id, fct_year, dim_state, fct_price::BIGINT AS fct_price, url
FROM (SELECT DISTINCT dim_car_model, listing_id, fct_year, dim_state, fct_price, url FROM prod_listings)
WHERE dim_car_model IS NOT NULL AND listing_id IS NOT NULL AND fct_year IS NOT NULL
WINDOW newest_first AS (PARTITION BY dim_car_model ORDER BY fct_year DESC, listing_id, fct_price, dim_state, url)
QUALIFY row_no <= 5
