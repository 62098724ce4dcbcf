-- The rows of both tables; of those with the same key, the lowest precedence wins.
SELECT
    *,
    row_number() OVER (
        ORDER BY dim_processing_date DESC, processing_date DESC, fct_price, dim_car_model DESC, fct_installment DESC,
            fct_year DESC, fct_mileage DESC, dim_color DESC, dim_location DESC, dim_state DESC
    ) AS precedence
FROM (
    SELECT *, true AS is_staged FROM $staging_as_prod
    UNION ALL BY NAME
    SELECT *, false AS is_staged FROM prod_listings
)
WHERE listing_id IS NOT NULL
