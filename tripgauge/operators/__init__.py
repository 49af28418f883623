"""Generic DataFrame transformations with no ride-specific logic."""
