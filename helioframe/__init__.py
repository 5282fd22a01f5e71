"""Spark jobs that clean, profile, enrich, forecast and score hourly weather and solar output."""

__version__ = "0.1.0"
