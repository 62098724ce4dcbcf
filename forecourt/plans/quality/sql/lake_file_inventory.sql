SELECT
    file_path,
    if(contains(file_name, '_'), lower(split_part(file_name, '_', 1)), NULL) AS file_model,
    try_strptime(regexp_extract(file_name, '[0-9]{8}'), '%Y%m%d')::DATE AS file_date,
    max(landed_at) AS landed_at,
    count(*) AS row_count,
    count(state) AS with_state
FROM $lake_file_rows
GROUP BY ALL
