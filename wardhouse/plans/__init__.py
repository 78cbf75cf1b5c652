"""Scheduled jobs: the daily refresh, its individual steps, and the merges."""
