"""Attendance analytics for a network of workout clubs, on Apache Spark."""

__version__ = "0.1.0"
