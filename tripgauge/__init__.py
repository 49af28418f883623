"""Transforms ride event streams into feature tables that track ride-time estimate bias."""

__version__ = "0.1.0"
