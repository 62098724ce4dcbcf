SELECT
    *,
    row_count / nullif(sum(row_count) OVER (), 0) AS row_share,
    listings / nullif(sum(listings) OVER (), 0) AS listing_share
FROM (
    SELECT region, count(*) AS row_count, count(DISTINCT listing_id) AS listings
    FROM staging_listings LEFT JOIN state_regions USING (state)
    GROUP BY ALL
)
