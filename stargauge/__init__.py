"""Stargauge: rating analytics and rating prediction on Spark."""

__version__ = "0.1.0"
