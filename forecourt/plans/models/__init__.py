"""Statistical models of prices, variants and loans."""
