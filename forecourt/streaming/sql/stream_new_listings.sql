WITH days AS (
    SELECT listing_id, day AS passed_date, min(extracted_date) AS passed_at FROM $identified_sink GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY passed_date) > 1 AS is_return
FROM days AS own
WHERE NOT EXISTS (
    SELECT 1
    FROM days AS earlier
    WHERE earlier.listing_id = own.listing_id AND own.passed_date - earlier.passed_date BETWEEN 1 AND 7
)
