WITH adverts AS (
    SELECT listing_id, seller, car_model, year, ln(min(amount)) AS log_price
    FROM (
        SELECT
            listing_id, seller, lower(model) AS car_model, $plain_year(year) AS year, $positive_amount(price) AS amount
        FROM $lake_file_rows
    )
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT car_model, seller, count(*) AS adverts, exp(avg(premium)) AS price_level
FROM (SELECT *, log_price - avg(log_price) OVER (PARTITION BY car_model, year) AS premium FROM adverts)
GROUP BY ALL
