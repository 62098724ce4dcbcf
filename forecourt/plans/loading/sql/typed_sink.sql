SELECT
    listing_id, car_model, title, $whole_number(price) AS price, variant, transmission,
    $whole_number(installment) AS installment, year, $whole_number(mileage) AS mileage,
    color, location, state, url, image, extracted_date, TIMESTAMP '2025-03-01 01:00:00' AS processing_date
FROM (
    SELECT year, extracted_date, nullif(nullif(COLUMNS(* EXCLUDE (year, extracted_date)), 'None'), 'nan') AS "\0"
    FROM daily_sink
)
