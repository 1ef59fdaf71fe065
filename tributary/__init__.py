"""Integrate and historise business data from several source systems on Spark."""

__version__ = "0.1.0"
