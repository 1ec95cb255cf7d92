"""Serving tables for dashboards: schemas, refreshes and summaries."""
