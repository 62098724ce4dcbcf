SELECT batch_id, job_name, processed_time, spelled AS status, row_count::BIGINT AS row_count
FROM batch_log
JOIN (VALUES ('Success', 1), ('Failed', 2), ('Pending', 3)) AS known (spelled, precedence)
    ON lower(batch_log.status) = lower(spelled)
QUALIFY row_number() OVER (PARTITION BY batch_id, job_name ORDER BY processed_time DESC, precedence, row_count DESC) = 1
