"""Sync and analytics for electronic-signature envelopes on Apache Spark."""

__version__ = "0.1.0"
