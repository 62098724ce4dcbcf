SELECT
    listing_id,
    run::INTEGER AS version,
    price,
    min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY listing_id ORDER BY run) AS valid_to,
    count(*)::INTEGER AS days_seen
FROM (
    SELECT *, count(*) FILTER (step IS DISTINCT FROM 0) OVER (PARTITION BY listing_id ORDER BY day) AS run
    FROM $price_moves
)
GROUP BY listing_id, run, price
