WITH
    planned AS (SELECT source_id, url, min(page_number) AS page_number FROM $expand_search_pages GROUP BY ALL),
    fetches AS (SELECT *, fetched_at::DATE AS crawl_date FROM list_pages),
    crawl_days AS (SELECT list(DISTINCT crawl_date) FROM fetches),
    due AS (SELECT source_id, unnest((SELECT * FROM crawl_days)) AS crawl_date FROM search_sources),
    landed AS (SELECT DISTINCT source_id, crawl_date, url, true AS has_landed FROM fetches WHERE html IS NOT NULL),
    tries AS (SELECT source_id, crawl_date, count(*) AS tries FROM fetches GROUP BY ALL)
SELECT
    source_id,
    crawl_date,
    count(page_number)::INTEGER AS planned,
    coalesce(any_value(tries), 0) AS fetches,
    count(has_landed)::INTEGER AS landed,
    (count(page_number) - count(has_landed))::INTEGER AS missing,
    min(page_number) FILTER (has_landed IS NULL) AS first_missing
FROM due
LEFT JOIN planned USING (source_id)
LEFT JOIN landed USING (source_id, crawl_date, url)
LEFT JOIN tries USING (source_id, crawl_date)
GROUP BY source_id, crawl_date
