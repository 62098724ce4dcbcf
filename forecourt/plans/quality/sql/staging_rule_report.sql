WITH
    rules (column_name, rule_name, most) AS (
        SELECT unnest(['state', 'listing_image', 'price', 'url', 'car_model']), 'not_null', NULL
        UNION ALL SELECT 'installment', 'max_length', 60
        UNION ALL SELECT unnest(['variant', 'transmission', 'color', 'car_model']), 'max_length', 50
        UNION ALL SELECT
            unnest(['listing_id', 'title', 'year', 'mileage', 'location', 'state', 'listing_image', 'price', 'url']),
            'max_length',
            255
    ),
    cells AS (
        SELECT *
        FROM (SELECT * EXCLUDE (landed_at, image), model AS car_model, image[1] AS listing_image FROM lake_listings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    )
SELECT
    rules.column_name,
    rule_name,
    count(cells.column_name) FILTER (if(rule_name = 'not_null', cell IS NULL, length(cell) > most)) AS violations,
    count(cells.column_name) AS checked_rows
FROM rules LEFT JOIN cells ON rules.column_name = cells.column_name
GROUP BY ALL
