SELECT
    source_id,
    page_number::INTEGER AS page_number,
    replace(url_template, 'page_number=X', 'page_number=' || page_number) AS url,
    CASE
        WHEN contains(lower(url_template), 'myvi') THEN 'myvi'
        WHEN contains(lower(url_template), 'city') THEN 'city'
        WHEN contains(lower(url_template), 'vios') THEN 'vios'
        ELSE 'unknown'
    END AS source_model
FROM (SELECT *, unnest(generate_series(first_page, last_page)) AS page_number FROM search_sources)
