"""Clinic jobs: late-payment fines, community-service roster and visit reports."""
