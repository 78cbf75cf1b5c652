"""Default query arguments, fixed so that results do not depend on the current time."""

from datetime import date

AS_OF = date(2025, 1, 1)
"""Reporting date, used to calculate ages and detect future birthdates."""

LABEL_SEED = 42
"""Seed for the mock readmission label."""
