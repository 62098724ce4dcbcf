SELECT
    listing_id, model AS car_model, title, price, variant, transmission, installment,
    TRY_CAST(regexp_extract(year, '^ *([0-9]{1,4})(\.0)? *$', 1) AS INTEGER) AS year,
    mileage, color, location, state, url, image[1] AS image, TIMESTAMP '2025-03-14 01:00:00' AS extracted_date
FROM $lake_file_rows
WHERE contains(file_path, '20250314') AND state IS NOT NULL
