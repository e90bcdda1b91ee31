"""Sync plans expressed as DataFrames. Nothing in this package modifies a catalog."""
