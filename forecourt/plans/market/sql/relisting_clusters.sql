WITH RECURSIVE
    links AS (
        SELECT DISTINCT own.listing_id, other.listing_id AS neighbour
        FROM $own_photos AS own JOIN $own_photos AS other USING (image_url)
    ),
    reached AS (
        SELECT listing_id, listing_id AS origin FROM listing_images
        UNION
        SELECT neighbour, origin FROM reached JOIN links USING (listing_id) WHERE origin < neighbour
    )
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT listing_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
