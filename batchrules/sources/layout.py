"""A clean, bucketed copy of the fact tables in the catalog.

The clinic reports join visits and payments on the visit id again and again,
and the bank reports group instalments by credit.  Storing the deduplicated
facts bucketed (and sorted) on those keys, with the same bucket count for
tables that are joined together, lets Spark join and aggregate them without
shuffling either side.  The code tables and the small dimension tables are
copied as they are.

``CatalogTables`` reads the copy with the same interface as ``TableSet``, so
every job runs unchanged on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.sources.schemas import CODE_TABLE_MAX_ROWS, CODE_TABLES, INPUT_KEYS, INPUT_SCHEMAS
from batchrules.sources.tables import TableSet

# Bucketing of the fact tables: column and whether the copy is deduplicated on
# the declared key (repeated loads are exact copies of a key).
BUCKET_KEYS = {
    "atencion": "ate_id",
    "pago_atencion": "ate_id",
    "cuota_credito_cliente": "nro_solic_credito",
    "credito_cliente": "nro_solic_credito",
}


def write_bucketed_layout(spark: SparkSession, source: TableSet, database: str,
                          buckets: int, path: str | None = None) -> None:
    """Write every input table of ``source`` into ``database``.

    Fact tables are deduplicated on their key and bucketed by ``BUCKET_KEYS``
    into ``buckets`` buckets; choose ``buckets`` so one bucket of the largest
    table is a few hundred megabytes.  ``path`` places the database's files
    (a shared folder on a cluster).  Existing tables are refused, never
    replaced: write each layout into a new database.
    """
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location}")
    for name in INPUT_SCHEMAS:
        df = source[name]
        writer_df = df
        if name in BUCKET_KEYS:
            writer_df = df.dropDuplicates(list(INPUT_KEYS[name]))
        writer = writer_df.write.mode("errorifexists").format("parquet")
        if name in BUCKET_KEYS:
            key = BUCKET_KEYS[name]
            writer = writer.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(f"{database}.{name}")


class CatalogTables(TableSet):
    """The input tables of a catalog database, with the ``TableSet`` interface."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)
        self.database = database

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = INPUT_SCHEMAS[name]
            df = self.spark.table(f"{self.database}.{name}")
            self._frames[name] = df.select(
                *[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return self._frames[name]

    def code_table(self, name: str) -> DataFrame:
        df = self[name]
        if name in CODE_TABLES and df.limit(CODE_TABLE_MAX_ROWS + 1).count() <= CODE_TABLE_MAX_ROWS:
            return F.broadcast(df)
        return df
