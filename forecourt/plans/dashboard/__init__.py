"""The dashboard snapshot and the metrics for its charts."""
