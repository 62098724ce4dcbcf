SELECT state, band_no, band, count(*) FILTER (price <= up_to AND (price > above OR (price = 0 AND band_no = 1))) AS cars
FROM (
    SELECT
        state,
        $plain_number(price) AS price,
        unnest([1, 2, 3, 4, 5, 6]) AS band_no,
        unnest(['0-10k', '10k-20k', '20k-30k', '30k-40k', '40k-50k', '50k+']) AS band,
        unnest([0, 10000, 20000, 30000, 40000, 500000]) AS above,
        unnest([10000, 20000, 30000, 40000, 500000, 'infinity'::DOUBLE]) AS up_to
    FROM staging_listings
    WHERE car_model = 'Vios'
)
GROUP BY ALL
