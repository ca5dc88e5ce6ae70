"""Data quality checks for the bank's tables, with reports and row-level violation details."""
