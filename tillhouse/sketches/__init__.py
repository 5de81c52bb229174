"""Sketch-based approximate queries and audit sampling."""
