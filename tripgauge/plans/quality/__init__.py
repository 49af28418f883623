"""Jobs that report data quality issues in ride events and their impact on the bias feature."""
