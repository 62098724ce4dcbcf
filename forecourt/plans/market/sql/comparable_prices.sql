SELECT
    own.*,
    count(other.fct_price) AS comparables,
    avg(other.fct_price) AS comparable_mean,
    own.fct_price / comparable_mean AS price_ratio,
    count(*) FILTER (other.fct_price < own.fct_price) AS cheaper
FROM $offers AS own
LEFT JOIN $offers AS other
    ON other.dim_car_model = own.dim_car_model AND other.fct_year = own.fct_year
    AND other.listing_id <> own.listing_id AND abs(other.fct_mileage - own.fct_mileage) <= 5000
GROUP BY 1, 2, 3, 4, 5
