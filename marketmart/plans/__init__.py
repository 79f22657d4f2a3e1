"""Runnable jobs over source folders: batch runs and incremental refresh."""
