"""Source data quality checks for invalid rows, gaps, unmapped values and mismatches."""
