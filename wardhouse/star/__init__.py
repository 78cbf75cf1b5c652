"""The star schema: four dimensions and three facts, built from the raw feeds."""
