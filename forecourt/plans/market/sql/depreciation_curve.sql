WITH years AS (
    SELECT
        dim_car_model, fct_year, count(*) AS offers,
        quantile_cont(fct_price, 0.25) AS p25,
        quantile_cont(fct_price, 0.5) AS median_price,
        quantile_cont(fct_price, 0.75) AS p75,
        quantile_cont(fct_mileage, 0.5) AS median_mileage
    FROM $offers
    GROUP BY ALL
)
SELECT own.*, own.median_price / newer.median_price AS kept_ratio
FROM years AS own
LEFT JOIN years AS newer ON newer.dim_car_model = own.dim_car_model AND newer.fct_year = own.fct_year::BIGINT + 1
