SELECT
    *,
    (row_number() OVER (PARTITION BY state ORDER BY sha256(listing_id)))::INTEGER AS draw_no,
    count(*) OVER (PARTITION BY state) AS state_listings,
    state_listings / least(state_listings, 50) AS weight
FROM (SELECT DISTINCT state, listing_id FROM staging_listings WHERE listing_id IS NOT NULL)
QUALIFY draw_no <= 50
