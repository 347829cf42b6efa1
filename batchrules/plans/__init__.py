"""End-to-end jobs and reports of the bank, HR and clinic domains.

Each job is a function from DataFrames to DataFrames plus a ``*_query``
function that reads the tables of a folder and runs the job, taking
``(spark, path)``.  Where a query's result can be stated in plain SQL, the
statement lives beside the job as ``<query>.sql``; it is written for DuckDB
over the same Parquet tables registered as views and serves as an
independent check of the DataFrame plan.
"""

from __future__ import annotations

import datetime as _dt
from importlib import resources

# Processing date of the shipped table snapshot: the tables were captured on
# this day, so the prior-year jobs look at 2025 when no date is given.
PROCESS_DATE = _dt.date(2026, 1, 20)


def sql_text(package: str, name: str) -> str:
    """The statement stored as ``<name>.sql`` in a plans package."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
