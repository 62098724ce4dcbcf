WITH daily AS (
    SELECT listing_id, processing_date::DATE AS day, max(TRY_CAST(bare AS BIGINT)) AS reading
    FROM (SELECT *, regexp_replace(mileage, '[, ]', '', 'g') AS bare FROM staging_listings)
    WHERE regexp_full_match(bare, '[0-9]{1,9}')
    GROUP BY ALL
    HAVING reading > 0
)
SELECT
    listing_id, own.day AS seen_date, own.reading AS mileage,
    earlier.reading AS earlier_max, earlier.day AS earlier_date, earlier.reading - own.reading AS rollback_km
FROM daily AS own JOIN daily AS earlier USING (listing_id)
WHERE earlier.day < own.day AND earlier.reading > own.reading
QUALIFY row_number() OVER (PARTITION BY listing_id, own.day ORDER BY earlier.reading DESC, earlier.day) = 1
