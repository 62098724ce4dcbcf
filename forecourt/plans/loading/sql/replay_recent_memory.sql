WITH RECURSIVE
    days AS (SELECT listing_id, day, count(*) AS row_count FROM $identified_sink GROUP BY ALL),
    passes AS (
        SELECT listing_id, 1 AS pass_no, min(day) AS passed_date FROM days GROUP BY listing_id
        UNION ALL
        SELECT listing_id, pass_no + 1, min(day)
        FROM passes JOIN days USING (listing_id)
        WHERE day > passed_date + 7
        GROUP BY listing_id, pass_no
    )
SELECT listing_id, pass_no, passed_date, sum(row_count)::BIGINT AS rows_covered
FROM passes JOIN days USING (listing_id)
WHERE day BETWEEN passed_date AND passed_date + 7
GROUP BY ALL
