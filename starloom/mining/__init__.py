"""Data mining: market basket analysis, identity resolution and geospatial analysis."""
