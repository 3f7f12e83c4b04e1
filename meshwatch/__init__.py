"""Threat detection for sensor networks on Apache Spark."""

__version__ = "0.1.0"
