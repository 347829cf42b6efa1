"""HR jobs: employee credentials and staff reports."""
