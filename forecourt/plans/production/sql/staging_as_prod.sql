SELECT
    listing_id,
    $canonical_model(car_model) AS dim_car_model,
    price AS price_text,
    fct_price,
    if(installment IS NULL, $estimated_installment(fct_price), $whole_number(installment)) AS fct_installment,
    TRY_CAST($whole_number(year) AS INTEGER) AS fct_year,
    $whole_number(mileage) AS fct_mileage,
    color AS dim_color, location AS dim_location, state AS dim_state, url, image,
    processing_date::DATE AS dim_processing_date,
    processing_date, installment, year, mileage
FROM (SELECT *, $whole_number(price) AS fct_price FROM staging_listings)
