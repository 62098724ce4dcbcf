SELECT
    car_model,
    $1,
    band_no::INTEGER AS band_no,
    CASE band_no
        WHEN 1 THEN '0-10k'
        WHEN bands THEN format('{}0k+', band_no - 1)
        ELSE format('{}0k-{}0k', band_no - 1, band_no)
    END AS band,
    count(*) FILTER (price >= 0 AND band_no = least(bands, greatest(1, ceil(price / 10000)))) AS cars
FROM (
    SELECT *, unnest(generate_series(1, bands)) AS band_no
    FROM (SELECT *, if(car_model = 'Myvi', 6, 10) AS bands FROM $chart_rows WHERE $1 IS NOT NULL)
)
GROUP BY ALL
