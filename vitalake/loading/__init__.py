"""Ingestion of source tables into the raw layer: full, merge and cursor-based loads, and their audit trail."""
