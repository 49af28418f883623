"""Utilities to start streaming queries, write them to tables and record data quality metrics."""
