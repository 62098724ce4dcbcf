SELECT
    listing_id,
    CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed' ELSE 'repriced' END AS change_kind,
    old_price,
    new_price
FROM (
    SELECT
        listing_id,
        arg_max(price, day) FILTER (age BETWEEN 7 AND 13) AS old_price,
        arg_max(price, day) FILTER (age < 7) AS new_price
    FROM (SELECT *, max(day) OVER () - day AS age FROM $daily_prices)
    GROUP BY ALL
)
WHERE old_price IS DISTINCT FROM new_price
