SELECT nullif(TRY_CAST(bare AS BIGINT), 0)
FROM (SELECT regexp_replace($1, 'RM|,| ', '', 'g') AS bare)
WHERE regexp_full_match(bare, '[0-9]{1,9}')
