SELECT * EXCLUDE (processing_date, installment, year, mileage)
FROM $staging_as_prod
QUALIFY row_number() OVER (
    PARTITION BY listing_id, dim_car_model, price_text
    ORDER BY processing_date, installment DESC, year DESC, mileage DESC,
        dim_color DESC, dim_location DESC, dim_state DESC, url DESC, image DESC
) = 1
