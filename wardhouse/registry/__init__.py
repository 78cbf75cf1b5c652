"""The diabetes registry, its reports, and rule-based cohorts."""
