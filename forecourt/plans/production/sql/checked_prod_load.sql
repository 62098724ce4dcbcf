SELECT
    listing_id, $canonical_model(car_model) AS dim_car_model, price AS fct_price,
    variant AS dim_variant, transmission AS dim_transmission,
    coalesce(installment, $estimated_installment(price)) AS fct_installment,
    year AS fct_year, mileage AS fct_mileage, color AS dim_color, location AS dim_location, state AS dim_state, url,
    extracted_date AS dim_extracted_date, processing_date AS dim_processing_date
FROM $sink_to_staging
WHERE price > 0
    AND greatest(length(listing_id), length(car_model), length(color), length(state)) <= 20
    AND greatest(0, length(variant), length(transmission), length(location), length(url)) <= 80
QUALIFY row_number() OVER (
    PARTITION BY listing_id, extracted_date
    ORDER BY price, dim_car_model DESC, variant DESC, transmission DESC, fct_installment DESC, year DESC,
        mileage DESC, color DESC, location DESC, state DESC, url DESC
) = 1
