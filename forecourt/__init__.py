"""Forecourt: a Spark warehouse and analytics library for used-car listings."""

__version__ = "0.1.0"
