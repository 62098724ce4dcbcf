SELECT *, if(fct_price < q1, 'low', 'high') AS side
FROM (
    SELECT *, quantile_cont(fct_price, 0.25) OVER peers AS q1, quantile_cont(fct_price, 0.75) OVER peers AS q3
    FROM $offers
    WINDOW peers AS (PARTITION BY dim_car_model, fct_year)
    QUALIFY count(*) OVER peers >= 5
)
WHERE fct_price NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
