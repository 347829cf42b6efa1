"""Checks run over the input tables before any job reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchrules.sources.checks import input_key_violations
from batchrules.sources.schemas import INPUT_KEYS
from batchrules.sources.tables import tables


def input_key_violations_query(spark: SparkSession, path: str) -> DataFrame:
    """Declared keys of every input table that are NULL or held by several rows."""
    t = tables(spark, path)
    return input_key_violations({name: t[name] for name in INPUT_KEYS})
