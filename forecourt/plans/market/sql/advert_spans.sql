SELECT car_model, listing_id, min(day) AS first_day, max(day) AS last_day, list(DISTINCT day) AS days
FROM $sightings
WHERE listing_id IS NOT NULL
GROUP BY ALL
