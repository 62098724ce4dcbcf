SELECT
    listing_id,
    count(*) AS held_rows,
    min(sink.extracted_date) AS first_extracted,
    max(sink.extracted_date) AS last_extracted,
    recent.extracted_date AS remembered_date,
    recent.price::BIGINT AS remembered_price
FROM $identified_sink AS sink
JOIN recent_listings AS recent USING (listing_id)
GROUP BY ALL
