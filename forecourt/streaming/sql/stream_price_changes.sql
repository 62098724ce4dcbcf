SELECT
    listing_id,
    extracted_date AS changed_at,
    lag(extracted_date) OVER in_order AS previous_at,
    lag(min(amount)) OVER in_order AS old_price,
    min(amount) AS new_price
FROM (SELECT *, $positive_amount(price) AS amount FROM $identified_sink)
WHERE amount > 0
GROUP BY listing_id, extracted_date
WINDOW in_order AS (PARTITION BY listing_id ORDER BY extracted_date)
QUALIFY old_price <> new_price
