"""Data quality: blocking checks, audit reports and data cleansing."""
