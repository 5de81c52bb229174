"""Ingestion of raw CSV exports into the typed, unvalidated Bronze layer."""
