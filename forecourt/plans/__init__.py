"""Batch jobs and reports, with one subpackage per subject area.

In each subpackage, the modules define DataFrame transformations, ``queries`` runs them on a dataset
directory, and ``sql`` provides the equivalent DuckDB queries for the tests.
"""
