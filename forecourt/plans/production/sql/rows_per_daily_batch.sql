SELECT strftime(day, '%Y%m%d') AS batch_id, count(price_text) AS row_count
FROM (SELECT DISTINCT processing_date::DATE AS day FROM staging_listings)
LEFT JOIN $staging_to_prod ON day = dim_processing_date
GROUP BY ALL
