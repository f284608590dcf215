"""Candlemill: Spark pipelines that turn exchange trades into versioned price bars, market status and alerts."""

__version__ = "0.1.0"
