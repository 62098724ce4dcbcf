"""Readers and writers for data outside the warehouse: datasets, the lake, databases and the catalog."""
