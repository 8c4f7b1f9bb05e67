"""Spark jobs that turn bus stop-event reports into clean trip tables."""

__version__ = "0.1.0"
