"""End-to-end jobs: from CSV files to sources, from sources to staging, and from staging to the warehouse."""
