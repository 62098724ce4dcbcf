SELECT
    file_path, listing_id, title, installment, year, variant, mileage, transmission, color, location, state,
    image[1] AS listing_image, price, url, to_json(image)::VARCHAR AS image, model AS car_model,
    CASE
        WHEN state IS NULL THEN 'dropped'
        WHEN model IS NULL OR price IS NULL OR url IS NULL OR image[1] IS NULL
            OR length(installment) > 60
            OR greatest(length(variant), length(transmission), length(color), length(model)) > 50
            OR greatest(
                length(listing_id), length(title), length(year), length(mileage), length(location), length(state),
                length(image[1]), length(price), length(url)
            ) > 255
            THEN 'refused'
        ELSE 'loaded'
    END AS fate
FROM $lake_file_rows
