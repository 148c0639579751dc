"""Data quality checks for sources and refreshes: dropped rows, inconsistencies, drift and failures."""
