SELECT listing_id, day, min(amount) AS price FROM $sightings WHERE listing_id IS NOT NULL AND amount > 0 GROUP BY ALL
