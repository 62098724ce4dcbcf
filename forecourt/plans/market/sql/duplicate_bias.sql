SELECT
    car_model,
    state,
    sum(sightings)::BIGINT AS row_count,
    count(*) AS listings,
    sum(total) / row_count AS row_mean,
    avg(total / sightings) AS listing_mean,
    row_mean / listing_mean AS bias_ratio,
    max(sightings) / row_count AS top_listing_share
FROM (
    SELECT car_model, state, listing_id, count(*) AS sightings, sum(amount) AS total
    FROM $sightings
    WHERE listing_id IS NOT NULL AND amount > 0
    GROUP BY ALL
)
GROUP BY car_model, state
