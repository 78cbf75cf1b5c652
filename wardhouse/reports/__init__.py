"""Reports for BI users on visits, clinicians, hospital stays, patients and measurements."""
