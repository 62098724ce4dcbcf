WITH
    weekly AS (
        SELECT car_model, listing_id, date_trunc('week', day)::DATE AS week_start, min(amount) AS price
        FROM $sightings
        WHERE listing_id IS NOT NULL AND amount > 0
        GROUP BY ALL
    ),
    week_before AS (SELECT car_model, listing_id, week_start + 7 AS week_start, price AS old_price FROM weekly)
SELECT *, 100 * product(weekly_ratio) OVER (PARTITION BY car_model ORDER BY week_start) AS price_index
FROM (
    SELECT
        car_model, week_start, count(*) AS adverts, count(old_price) AS matched,
        coalesce(geomean(price / old_price), 1) AS weekly_ratio
    FROM weekly LEFT JOIN week_before USING (car_model, listing_id, week_start)
    GROUP BY car_model, week_start
)
