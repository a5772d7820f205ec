"""Storage utilities for work folders, CSV outputs and Parquet tables."""
