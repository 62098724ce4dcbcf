SELECT states.*, national_mean, mean_price - national_mean AS price_diff
FROM (
    SELECT car_model, state, year, count(price) AS cars, avg(price) AS mean_price, stddev_samp(price) AS std_price
    FROM $chart_rows
    GROUP BY ALL
    HAVING cars >= 5
) AS states
JOIN $dashboard_national_prices USING (car_model, year)
