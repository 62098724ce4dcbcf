SELECT TRY_CAST(number AS INTEGER)
FROM (SELECT $plain_number($1) AS number)
WHERE number BETWEEN 0 AND 9999 AND number = floor(number)
