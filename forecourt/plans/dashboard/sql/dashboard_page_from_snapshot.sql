WITH chosen AS (SELECT * FROM $chart_rows WHERE car_model = 'Myvi' AND year BETWEEN 2015 AND 2020)
SELECT panel, item_no, state, year, band_no, cars, price_diff
FROM (
    SELECT 'years' AS panel, row_number() OVER (ORDER BY year DESC) AS item_no, year
    FROM (SELECT unnest(generate_series(min(year), max(year))) AS year FROM $chart_rows)
    UNION ALL BY NAME
    SELECT 'states' AS panel, row_number() OVER (ORDER BY count(*) DESC, state) AS item_no, state, count(*) AS cars
    FROM chosen GROUP BY state
    UNION ALL BY NAME
    SELECT 'gap' AS panel, row_number() OVER (ORDER BY state, year) AS item_no, state, year, count(price) AS cars,
        avg(price) - any_value(national_mean) AS price_diff
    FROM (SELECT *, avg(price) OVER (PARTITION BY year) AS national_mean FROM chosen)
    GROUP BY state, year HAVING count(price) >= 5
    UNION ALL BY NAME
    SELECT 'bands' AS panel, row_number() OVER (ORDER BY state, band_no) AS item_no, state, band_no,
        count(*) FILTER (price >= 0 AND band_no = least(6, greatest(1, ceil(price / 10000)))) AS cars
    FROM (SELECT *, unnest(generate_series(1, 6)) AS band_no FROM chosen) GROUP BY state, band_no
)
