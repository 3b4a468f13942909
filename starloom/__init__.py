"""Starloom: Spark jobs for building, validating and analysing a marketplace star schema."""

__version__ = "0.1.0"
