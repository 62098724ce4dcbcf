SELECT
    *,
    (rank() OVER (PARTITION BY car_model ORDER BY listings DESC))::INTEGER AS state_rank,
    listings / max(listings) OVER (PARTITION BY car_model) AS share_of_top
FROM (SELECT car_model, state, count(*) AS listings FROM $chart_rows GROUP BY ALL)
