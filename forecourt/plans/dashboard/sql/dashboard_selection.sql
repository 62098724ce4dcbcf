SELECT car_model, $plain_number(year) AS year, $plain_number(price) AS price, variant, mileage, state, location
FROM staging_listings
WHERE car_model = 'Vios' AND $plain_number(year) BETWEEN 2015 AND 2020
