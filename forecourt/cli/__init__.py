"""Command-line interface, used as the entry point for schedulers."""
