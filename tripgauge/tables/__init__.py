"""Storage locations, overwrite handling and catalog metadata for named tables."""
