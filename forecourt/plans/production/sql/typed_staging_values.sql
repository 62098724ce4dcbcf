SELECT
    listing_id, dim_car_model, fct_price, fct_installment, installment IS NULL AS estimated,
    fct_year, fct_mileage, dim_processing_date
FROM $staging_as_prod
