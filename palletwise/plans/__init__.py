"""Composed plans: export ingest, the metric views, and the star publish."""
