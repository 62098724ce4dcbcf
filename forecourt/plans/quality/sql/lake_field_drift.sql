WITH
    texts AS (
        SELECT
            * EXCLUDE (file_path, file_name, landed_at) REPLACE (nullif(len(image), 0)::VARCHAR AS image),
            try_strptime(regexp_extract(file_name, '[0-9]{8}'), '%Y%m%d')::DATE AS file_date
        FROM $lake_file_rows
    ),
    daily AS (
        SELECT file_date, field, count(*) AS row_count, count(nullif(cell, '')) AS filled
        FROM texts UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (file_date))))
        WHERE file_date IS NOT NULL
        GROUP BY ALL
    )
SELECT
    own.*,
    own.filled / own.row_count AS share,
    sum(earlier.filled) / sum(earlier.row_count) AS usual_share,
    coalesce(share < 0.5 * usual_share, false) AS has_dropped
FROM daily AS own
LEFT JOIN daily AS earlier ON earlier.field = own.field AND own.file_date - earlier.file_date BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4
