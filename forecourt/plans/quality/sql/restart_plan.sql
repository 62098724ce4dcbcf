WITH
    due AS (
        SELECT
            batch_id,
            max(processed_time) AS last_activity,
            unnest(['extract', 'load_sink', 'load_staging', 'load_prod', 'snapshot']) AS job_name,
            unnest([5, 4, 3, 2, 1]) AS jobs_left
        FROM batch_log
        GROUP BY batch_id
    ),
    failed AS (
        SELECT batch_id, job_name, count(DISTINCT processed_time) AS failures
        FROM batch_log
        WHERE lower(status) = 'failed'
        GROUP BY ALL
    )
SELECT batch_id, job_name AS resume_job, jobs_left, coalesce(failures, 0) AS failures, last_activity
FROM due
LEFT JOIN failed USING (batch_id, job_name)
ANTI JOIN (SELECT * FROM batch_log WHERE lower(status) = 'success') USING (batch_id, job_name)
QUALIFY jobs_left = max(jobs_left) OVER (PARTITION BY batch_id)
