"""Structured Streaming jobs: order line sets, daily order totals and customer state kept current."""

__all__ = []
