"""Rule-driven batch jobs for bank, HR and clinic tables, on PySpark.

Loyalty points, instalment deferral, employee credentials, late-payment fines
and a community-service roster, with the reports and data checks around them,
written as set-based DataFrame plans that Spark optimises and distributes.
"""
