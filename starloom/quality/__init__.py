"""Data quality: post-refresh validation, source constraints, profiling and anomaly reports."""
