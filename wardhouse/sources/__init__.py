"""Data sources and sinks: feeds, staging tables, the warehouse and relational databases."""
