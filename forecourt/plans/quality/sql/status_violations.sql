SELECT job_name, status, count(*) AS records, count(DISTINCT batch_id) AS batches, max(processed_time) AS last_seen
FROM batch_log
WHERE lower(status) NOT IN ('success', 'failed', 'pending')
GROUP BY ALL
