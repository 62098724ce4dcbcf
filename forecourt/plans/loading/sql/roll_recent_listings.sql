SELECT listing_id, car_model, price, day AS extracted_date
FROM (
    SELECT listing_id, car_model, $whole_number(price) AS price, day, extracted_date AS seen_at FROM $identified_sink
    UNION ALL
    SELECT listing_id, car_model, price::BIGINT, extracted_date, NULL FROM recent_listings
)
WHERE listing_id NOT IN ('None', 'nan')
    AND day > (SELECT coalesce(max(extracted_date)::DATE - 7, DATE '-infinity') FROM daily_sink)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY day DESC, seen_at DESC, price, car_model DESC) = 1
