SELECT 'model' AS kind, $canonical_model(car_model) AS choice, count(*) AS row_count FROM staging_listings GROUP BY ALL
UNION ALL
SELECT 'year', offered::VARCHAR, count(year)
FROM (SELECT unnest(generate_series(min(year), max(year))) AS offered FROM $chart_rows)
LEFT JOIN $chart_rows ON offered = year
GROUP BY offered
