"""Data quality checks for warehouse layers, incoming files and job runs."""
