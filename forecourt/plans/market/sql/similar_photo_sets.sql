WITH photos AS (SELECT *, count(*) OVER (PARTITION BY listing_id) AS set_size FROM $own_photos)
SELECT
    a.listing_id AS listing_a,
    b.listing_id AS listing_b,
    count(*)::INTEGER AS shared_photos,
    count(*) / (a.set_size + b.set_size - count(*)) AS similarity
FROM photos AS a JOIN photos AS b USING (image_url)
WHERE a.listing_id < b.listing_id
GROUP BY a.listing_id, b.listing_id, a.set_size, b.set_size
HAVING similarity >= 0.5
