"""Jobs that register, extend, look up and serve the per-city features."""
