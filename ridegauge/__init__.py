"""Ride-marketplace health metrics on Spark: match rates by location and time, with smoothed rate lookups."""

__version__ = "0.1.0"
