SELECT
    listing_id, dim_processing_date, fct_price::BIGINT AS fct_price, dim_state,
    CASE WHEN bool_and(is_staged) OVER rivals THEN 'inserted' WHEN is_staged THEN 'updated' ELSE 'kept' END AS action,
    count(*) OVER rivals - 1 AS superseded
FROM $merge_candidates
WHERE dim_processing_date IS NOT NULL
WINDOW rivals AS (PARTITION BY listing_id, dim_processing_date)
QUALIFY precedence = min(precedence) OVER rivals
