"""Source data quality checks and audit reports that explain the dashboard's counts."""
