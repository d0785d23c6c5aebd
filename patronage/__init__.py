"""Scalable recency, frequency and monetary (RFM) customer analytics on Apache Spark."""

__version__ = "0.1.0"
