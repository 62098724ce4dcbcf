WITH
    adverts AS (SELECT * FROM $advert_spans),
    calendar AS (SELECT generate_series(min(first_day), max(last_day), INTERVAL 1 DAY)::DATE[] FROM adverts)
SELECT
    car_model,
    market_date,
    count(*) FILTER (list_contains(days, market_date)) AS seen,
    count(*) FILTER (market_date = first_day) AS arrived,
    count(*) FILTER (market_date = last_day) AS departed,
    count(*) FILTER (market_date BETWEEN first_day AND last_day) AS on_market
FROM (SELECT *, unnest((SELECT * FROM calendar)) AS market_date FROM adverts)
GROUP BY ALL
