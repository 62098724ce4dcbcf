SELECT TRY_CAST(bare AS DECIMAL(18, 0))::BIGINT
FROM (SELECT trim(replace(replace(replace($1, 'RM', ''), '/month', ''), ',', ''), ' ') AS bare)
WHERE regexp_full_match(bare, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
