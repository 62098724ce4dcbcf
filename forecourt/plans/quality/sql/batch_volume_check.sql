WITH successes AS (
    SELECT DISTINCT batch_id, job_name, processed_time, row_count::BIGINT AS row_count
    FROM batch_log
    WHERE lower(status) = 'success' AND processed_time IS NOT NULL AND row_count >= 0
)
SELECT
    *,
    CASE
        WHEN baseline IS NULL THEN 'unknown'
        WHEN row_count < baseline / 2 THEN 'low'
        WHEN row_count > baseline * 2 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM (
    SELECT *, (
        SELECT median(earlier.row_count)
        FROM successes AS earlier
        WHERE earlier.job_name = own.job_name
            AND own.processed_time::DATE - earlier.processed_time::DATE BETWEEN 1 AND 7
        HAVING count(*) >= 3
    ) AS baseline
    FROM successes AS own
)
