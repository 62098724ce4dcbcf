SELECT
    lake IS NOT NULL AS in_lake,
    sink IS NOT NULL AS in_sink,
    staging IS NOT NULL AS in_staging,
    prod IS NOT NULL AS in_prod,
    count(*) AS listings,
    coalesce(sum(lake), 0)::BIGINT AS lake_rows,
    coalesce(sum(sink), 0)::BIGINT AS sink_rows,
    coalesce(sum(staging), 0)::BIGINT AS staging_rows,
    coalesce(sum(prod), 0)::BIGINT AS prod_rows
FROM (SELECT listing_id, count(*) AS lake FROM lake_listings GROUP BY ALL)
FULL JOIN (SELECT listing_id, count(*) AS sink FROM daily_sink GROUP BY ALL) USING (listing_id)
FULL JOIN (SELECT listing_id, count(*) AS staging FROM staging_listings GROUP BY ALL) USING (listing_id)
FULL JOIN (SELECT listing_id, count(*) AS prod FROM prod_listings GROUP BY ALL) USING (listing_id)
WHERE listing_id NOT IN ('None', 'nan')
GROUP BY ALL
