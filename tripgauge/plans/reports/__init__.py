"""Batch reports on estimate accuracy."""
