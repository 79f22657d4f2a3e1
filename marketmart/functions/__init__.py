"""Reusable column expressions."""

from marketmart.functions.exact import (
    floor_div,
    interval_seconds,
    minutes_interval,
    percent_text,
    round_div,
)

__all__ = ["floor_div", "interval_seconds", "minutes_interval", "percent_text", "round_div"]
