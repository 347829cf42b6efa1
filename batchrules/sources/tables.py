"""Typed reads of the input tables.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of files).  It
is read with its declared schema, so Spark neither infers types nor reads more
footers than it needs, and filters and projections are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchrules.sources.schemas import CODE_TABLE_MAX_ROWS, CODE_TABLES, INPUT_SCHEMAS


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema, columns in declared order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def table_path(base: str, name: str, suffix: str = ".parquet") -> str:
    """Path of table ``name`` in folder ``base`` (``<base>/<name><suffix>``)."""
    return f"{base.rstrip('/')}/{name}{suffix}"


def table_glob(base: str, name: str) -> str:
    """A glob naming exactly one table, for streaming sources.

    Spark's file stream source rejects a single file as its path; a glob that
    matches only ``<name>.parquet`` works whether the table is one file or a
    folder of files (a matched folder is listed for its files).
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


class TableSet:
    """The input tables of one folder, read once per name.

    Handing out the same DataFrame object for a name lets Spark recognise a
    table scanned twice in one plan and reuse the exchange built over it.
    """

    def __init__(self, spark: SparkSession, base: str, suffix: str = ".parquet"):
        self.spark = spark
        self.base = base
        self.suffix = suffix
        self._frames: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(
                self.spark, table_path(self.base, name, self.suffix), INPUT_SCHEMAS[name])
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def code_table(self, name: str) -> DataFrame:
        """A catalogue table, marked for broadcast once its size is checked.

        The row count is verified once per table set, so a catalogue that has
        grown is noticed by the next run; one larger than the bound is joined
        normally and Spark chooses the strategy.
        """
        df = self[name]
        if name not in CODE_TABLES:
            return df
        if name not in self._small:
            self._small[name] = df.limit(CODE_TABLE_MAX_ROWS + 1).count() <= CODE_TABLE_MAX_ROWS
        return F.broadcast(df) if self._small[name] else df


def tables(spark: SparkSession, base: str, suffix: str = ".parquet") -> TableSet:
    """The tables of folder ``base``, read on first use.

    Table ``name`` is ``<base>/<name><suffix>``: a Parquet file or a folder of
    Parquet files; pass ``suffix=""`` for folders named after the table.
    """
    return TableSet(spark, base, suffix)
