"""Load lake data into the sink table, then into staging with a seven-day deduplication window."""
