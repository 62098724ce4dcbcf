SELECT
    listing_id, dim_car_model, fct_price::BIGINT AS fct_price, dim_state, dim_processing_date,
    CASE WHEN bool_and(is_staged) OVER advert THEN 'inserted' WHEN is_staged THEN 'updated' ELSE 'kept' END AS action
FROM $merge_candidates
WINDOW advert AS (PARTITION BY listing_id)
QUALIFY precedence = min(precedence) OVER advert
