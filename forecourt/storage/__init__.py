"""Crash-safe Parquet storage: interrupted jobs never expose partial writes."""
