"""Data quality checks that detect source data issues affecting the marts."""
