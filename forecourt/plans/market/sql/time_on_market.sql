WITH
    adverts AS (
        SELECT
            car_model,
            (last_day - first_day + 1)::INTEGER AS days_listed,
            max(last_day) OVER () - last_day > 7 AS has_ended
        FROM $advert_spans
    ),
    durations AS (
        SELECT
            car_model,
            days_listed,
            (sum(count(*)) OVER (PARTITION BY car_model ORDER BY days_listed DESC))::BIGINT AS at_risk,
            count(*) FILTER (has_ended) AS ended,
            count(*) FILTER (NOT has_ended) AS running
        FROM adverts
        GROUP BY car_model, days_listed
    )
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY car_model ORDER BY days_listed) AS still_listed FROM durations
