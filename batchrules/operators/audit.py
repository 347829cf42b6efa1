"""Labelled audit lines: one ``(key, label, value)`` row per reported value.

Jobs that used to print per-row values for an operator to read now return
them as rows, so the audit trail can be stored, filtered and compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def audit_report(df: DataFrame, key: str | Sequence[str], labels: dict[str, Column | str],
                 label_name: str = "etiqueta", value_name: str = "valor") -> DataFrame:
    """Unpivot chosen values to text rows, one per label and input row.

    ``labels`` maps each label to a column or expression; values are rendered
    as text.  Columns not listed never appear, which is how secrets are kept
    out of the report.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = {f"_a{i}": (F.col(v) if isinstance(v, str) else v).cast("string")
            for i, v in enumerate(labels.values())}
    wide = df.select(*keys, *[c.alias(n) for n, c in cols.items()])
    names = list(labels)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(label).alias(label_name), F.col(f"_a{i}").alias(value_name))
        for i, label in enumerate(names)
    ])).alias("_line")
    return wide.select(*keys, stacked).select(*keys, f"_line.{label_name}",
                                              f"_line.{value_name}")
