"""Constraint checks run before a table is published or a job reads its inputs.

Parquet does not enforce NOT NULL, primary keys or column widths, so these
checks list every breach as rows instead.  Each check is a filter or an
aggregate over the whole table; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchrules.sources.schemas import INPUT_KEYS


def constraint_violations(df: DataFrame, row_id: str, not_null: Sequence[str] = (),
                          key: Sequence[str] = (), width: Mapping[str, int] | None = None,
                          max_value: Mapping[str, int] | None = None) -> DataFrame:
    """Rows ``(row_id, regla, valor)`` for each breached constraint.

    ``not_null:<col>`` for a NULL (valor NULL), ``width:<col>`` for text longer
    than its width in characters, ``digits:<col>`` for a number above its
    largest value, and ``duplicate_key`` for a key held by several rows.

    The row-level rules are checked in one pass: each row yields an array of
    its breaches, which is exploded.  Repeated keys come from one aggregate.
    """
    def breach(cond, rule: str, value):
        return F.when(cond, F.struct(F.lit(rule).alias("regla"),
                                     value.cast("string").alias("valor")))

    checks = [breach(F.col(c).isNull(), f"not_null:{c}", F.lit(None)) for c in not_null]
    checks += [breach(F.length(F.col(c)) > w, f"width:{c}", F.col(c))
               for c, w in (width or {}).items()]
    checks += [breach(F.col(c) > mx, f"digits:{c}", F.col(c))
               for c, mx in (max_value or {}).items()]
    out = None
    if checks:
        out = df.select(F.col(row_id), F.explode(F.array_compact(F.array(*checks))).alias("_b")) \
            .select(row_id, "_b.regla", "_b.valor")
    if key:
        dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        dups = dup.select(
            F.col(row_id) if row_id in key else F.lit(None).alias(row_id),
            F.lit("duplicate_key").alias("regla"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("valor"))
        out = dups if out is None else out.unionByName(dups)
    return out


def key_violations(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Keys of ``table`` that have a NULL part or occur in more than one row.

    ``clave`` is the key as decimal text joined by ``|`` (a NULL part empty),
    ``filas`` the rows holding it and ``distintas`` the distinct whole rows
    among them (1 means the repeats are exact copies).

    Equal rows are counted first, then the kinds of rows of each key.  Both
    counts begin before rows are moved, so a key that holds much of a table does
    not gather its rows in one task.
    """
    keys = [F.col(k) for k in key]
    any_null = reduce(Column.__or__, [k.isNull() for k in keys])
    kinds = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return kinds.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("filas"), F.count(F.lit(1)).cast("long").alias("distintas")
    ).where(any_null | (F.col("filas") > 1)).select(
        F.lit(table).alias("tabla"),
        F.concat_ws("|", *[F.coalesce(k.cast("string"), F.lit("")) for k in keys]).alias("clave"),
        "filas", "distintas")


def input_key_violations(tables: Mapping[str, DataFrame],
                         keys: Mapping[str, Sequence[str]] = INPUT_KEYS) -> DataFrame:
    """:func:`key_violations` for every input table, in one result."""
    out = None
    for name, key in keys.items():
        if name not in tables:
            continue
        part = key_violations(tables[name], name, key)
        out = part if out is None else out.unionByName(part)
    return out
