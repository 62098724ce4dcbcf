SELECT *, price - lag(price) OVER (PARTITION BY listing_id ORDER BY day) AS step FROM $daily_prices
