WITH texts AS (
    SELECT
        unnest(['price', 'installment', 'year', 'mileage']) AS column_name,
        unnest([price, installment, year, mileage]) AS bad_value
    FROM staging_listings
)
SELECT *, count(*) AS row_count
FROM (
    SELECT
        *,
        $whole_number(bad_value) IS NULL AS prod_fails,
        column_name IN ('price', 'year') AND $plain_number(bad_value) IS NULL AS dashboard_fails
    FROM texts
)
WHERE bad_value IS NOT NULL AND (prod_fails OR dashboard_fails)
GROUP BY ALL
