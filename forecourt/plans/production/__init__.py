"""Load staging data into the typed production tables and the image table."""
