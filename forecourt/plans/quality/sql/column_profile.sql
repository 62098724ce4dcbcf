SELECT * FROM $table_profile(lake_listings)
UNION ALL SELECT * FROM $table_profile(daily_sink)
UNION ALL SELECT * FROM $table_profile(staging_listings)
