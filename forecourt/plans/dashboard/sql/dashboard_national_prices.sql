SELECT car_model, year, count(price) AS cars, avg(price) AS national_mean FROM $chart_rows GROUP BY ALL
