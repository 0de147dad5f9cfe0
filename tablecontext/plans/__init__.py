"""Catalog metadata and routing plans for source tables."""
