SELECT
    column_name, bad_value, max_length, length(bad_value)::INTEGER AS value_length,
    count(*) AS row_count, min(processing_date) AS first_seen
FROM (
    SELECT
        unnest(['listing_id', 'car_model', 'color', 'location', 'state', 'url']) AS column_name,
        unnest([listing_id, car_model, color, location, state, url]) AS bad_value,
        unnest([255, 20, 20, 80, 80, 80]) AS max_length,
        processing_date
    FROM staging_listings
)
WHERE length(bad_value) > max_length
GROUP BY ALL
