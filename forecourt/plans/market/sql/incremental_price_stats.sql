SELECT
    lower(car_model) AS car_model, state, count(*) AS cars, count(*) FILTER (is_added) AS added_cars,
    avg(amount) AS mean_price, stddev_samp(amount) AS std_price
FROM (
    SELECT car_model, state, $positive_amount(price) AS amount, false AS is_added FROM staging_listings
    UNION ALL
    SELECT car_model, state, $positive_amount(price), true FROM daily_sink
)
WHERE amount > 0 AND car_model NOT IN ('None', 'nan') AND state NOT IN ('None', 'nan')
GROUP BY 1, 2
