"""Bank jobs: loyalty points, instalment deferral and credit reports."""
