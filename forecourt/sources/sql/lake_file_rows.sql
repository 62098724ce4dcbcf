SELECT *, string_split(file_path, '/')[-1] AS file_name
FROM lake_listings
WHERE starts_with(file_path, 'raw/listings/') AND ends_with(lower(file_path), '.parquet')
