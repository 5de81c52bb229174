"""Pipelines that orchestrate the layers, from ingestion to the model tests."""
