"""A health-record warehouse with risk scores and cohort registries, built on Apache Spark."""
