SELECT
    listing_id, dim_car_model, fct_price::BIGINT AS fct_price, fct_installment::BIGINT AS fct_installment, fct_year,
    fct_mileage::BIGINT AS fct_mileage, dim_color, dim_location, dim_state, url, dim_processing_date,
    coalesce(links, []) AS images
FROM prod_listings AS prod
LEFT JOIN (SELECT listing_id, list(DISTINCT image_url ORDER BY image_url) AS links FROM listing_images GROUP BY ALL)
    USING (listing_id)
WHERE listing_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY listing_id
    ORDER BY dim_processing_date DESC, prod.fct_price, dim_car_model DESC, prod.fct_installment DESC, fct_year DESC,
        prod.fct_mileage DESC, dim_color DESC, dim_location DESC, dim_state DESC, url DESC
)
