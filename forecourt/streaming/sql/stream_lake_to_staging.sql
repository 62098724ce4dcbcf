SELECT
    file_path,
    count(*) AS rows_read,
    count(*) FILTER (fate = 'dropped') AS dropped,
    count(*) FILTER (fate = 'refused') AS refused,
    count(*) FILTER (fate = 'loaded') AS loaded
FROM $fitted_lake_rows
GROUP BY ALL
