"""Incremental table updates from change feeds, run between or instead of full refreshes."""
