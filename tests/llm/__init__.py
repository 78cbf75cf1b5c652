"""Tests for the corpus operators. All texts, insults, URLs and credentials are synthetic."""
