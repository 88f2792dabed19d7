"""Sketch-based approximate aggregations and sampling."""
