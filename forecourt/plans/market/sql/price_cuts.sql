SELECT
    listing_id,
    arg_min(price, day) AS first_price,
    arg_max(price, day) AS last_price,
    (count(*) FILTER (step < 0))::INTEGER AS cuts,
    (count(*) FILTER (step > 0))::INTEGER AS rises,
    (min(day) FILTER (step < 0) - min(day))::INTEGER AS days_to_first_cut,
    -min(step) AS largest_cut,
    last_price / first_price AS kept_ratio
FROM $price_moves
GROUP BY listing_id
HAVING cuts > 0
