"""Data sources: files, message feeds, historical replays and synthetic data generators."""
