"""Structured Streaming versions of the order- and customer-level aggregates."""
