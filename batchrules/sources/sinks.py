"""Writing results: appends, versioned full refreshes and checked publishing.

Parquet folders have no transactions, and the library never deletes a path it
was handed.  A refreshed table is therefore a folder of versions: each load
writes a new ``v=<version>`` folder (failing if it exists), and becomes the
table's content only when its version is appended to the table's
``_versions`` manifest.  Readers take the version published last, so they see
either the old rows or the new ones, never a half-written or refused load; a
table without a published version is empty.

A checked load writes its version while Spark observes its counts, runs the
checks on those figures and publishes only if they pass; a refused or stopped
load leaves the previous version current.  Running the job again builds the
same rows from the unchanged inputs as a new version.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchrules.sources.tables import scan_table


@dataclass
class LoadReport:
    """What a checked load did: its counts, whether it published, and why not."""

    target: str
    published: bool
    counts: dict[str, int] = field(default_factory=dict)
    reason: str | None = None


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in order and type; columns ``df`` lacks are NULL."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def append_rows(df: DataFrame, target: str, schema: StructType) -> None:
    """Append rows to a Parquet table; unlisted columns are NULL.

    No duplicate check is made, so running a job twice appends twice.  Files
    become visible when the write job commits, so a run stopped earlier leaves
    the table as it was.
    """
    conform(df, schema).write.mode("append").parquet(target)


VERSIONS = "_versions"


def _new_version(target: str) -> tuple[str, str]:
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return version, f"{target.rstrip('/')}/v={version}"


def _publish_version(spark: SparkSession, target: str, version: str) -> None:
    # Ordered by publication: a load that began earlier may be published later.
    spark.createDataFrame([(version, time.time_ns())], "version string, published long") \
        .write.mode("append").parquet(f"{target.rstrip('/')}/{VERSIONS}")


def current_path(spark: SparkSession, target: str) -> str | None:
    """Folder of the published version of a refreshed table; ``None`` if none."""
    try:
        versions = spark.read.parquet(f"{target.rstrip('/')}/{VERSIONS}")
    except AnalysisException:
        return None
    latest = versions.agg(F.max(F.struct("published", "version")).alias("last")).first()["last"]
    return None if latest is None else f"{target.rstrip('/')}/v={latest['version']}"


def full_refresh(df: DataFrame, target: str) -> str:
    """Replace a table's rows with ``df`` as a new published version; returns its folder."""
    version, path = _new_version(target)
    df.write.mode("errorifexists").parquet(path)
    _publish_version(df.sparkSession, target, version)
    return path


def refresh_together(parts: Mapping[str, DataFrame], target: str) -> str:
    """Write several tables as folders of one version, which readers get all at once.

    Returns the version's folder, which :func:`current_path` gives from then on.
    """
    version, path = _new_version(target)
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    _publish_version(df.sparkSession, target, version)
    return path


def read_table(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Rows of a refreshed table's current version; none if nothing was published.

    Tables written by ``append_rows`` have no versions: read them with
    ``scan_table``.
    """
    path = current_path(spark, target)
    return spark.createDataFrame([], schema) if path is None else scan_table(spark, path, schema)


# The list of complete batches, beside their folders.
BATCHES = "_lotes"


def complete_batches(spark: SparkSession, target: str) -> dict[int, str]:
    """Folder of every numbered batch added to ``target`` so far; the list grows by a row a batch."""
    try:
        done = spark.read.schema("lote long, carpeta string").parquet(f"{target.rstrip('/')}/{BATCHES}")
        return dict(done.groupBy("lote").agg(F.min("carpeta")).collect())
    except AnalysisException:
        return {}


def append_batch(df: DataFrame, target: str, number: int) -> str:
    """Write a numbered batch as a folder of ``target`` and list it once it is complete; returns the folder."""
    folder = write_batch(df, target, number)
    list_batch(df.sparkSession, target, number, folder)
    return folder


def write_batch(df: DataFrame, target: str, number: int) -> str:
    """Write a numbered batch as a new folder of ``target`` without listing it as complete."""
    folder = f"{target.rstrip('/')}/lote={number}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(folder)
    return folder


def list_batch(spark: SparkSession, target: str, number: int, folder: str) -> None:
    """List ``folder`` as the complete batch ``number`` of ``target``."""
    spark.createDataFrame([(number, folder)], "lote long, carpeta string").coalesce(1) \
        .write.mode("append").parquet(f"{target.rstrip('/')}/{BATCHES}")


def read_batches(spark: SparkSession, folders: Sequence[str], schema: StructType | str) -> DataFrame:
    """The rows of batch folders; none without folders."""
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def update_matching(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table with the columns of ``changes`` set on rows whose keys match.

    ``changes`` carries the keys and the new values; NULL in a change column
    means "set to NULL" only where a change row matched.  The result is a new
    DataFrame, to be written to a new location.
    """
    keys = list(keys)
    cols = [c for c in changes.columns if c not in keys]
    renamed = changes.select(
        *keys, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_matched")
    )
    joined = table.join(renamed, on=keys, how="left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in cols else F.col(c)
        for c in table.columns
    ]
    return joined.select(*out)


def empty_like(df: DataFrame) -> DataFrame:
    """A frame with the same schema and no rows."""
    return df.limit(0)


def recreate_table(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Drop a catalog table if it exists and register it again, typed, over ``path``.

    The table is external: dropping it removes the catalog entry, never files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def publish_checked(spark: SparkSession, df: DataFrame, target: str, schema: StructType,
                    check: Callable[[dict[str, int], DataFrame], str | None],
                    metrics: dict[str, Column] | None = None) -> LoadReport:
    """Write ``df`` as a new version of ``target``, check it, and publish it if it passes.

    ``check`` gets the metrics observed while writing (``rows`` is always
    present), the written version's row count (``stored``) and its rows, and
    returns ``None`` to publish or the reason to refuse.  A version whose
    stored count differs from the produced one is refused, too.  A refused
    version stays unpublished and the previous one remains current.
    """
    m = {"rows": F.count(F.lit(1))}
    if metrics:
        m.update(metrics)
    version, path = _new_version(target)
    obs = Observation(f"load_{uuid.uuid4().hex[:8]}")
    conform(df, schema).observe(obs, *[c.alias(k) for k, c in m.items()]) \
        .write.mode("errorifexists").parquet(path)
    counts = {k: int(v) if v is not None else 0 for k, v in obs.get.items()}
    written = scan_table(spark, path, schema)
    counts["stored"] = written.count()
    reason = check(counts, written)
    if reason is None and counts["stored"] != counts["rows"]:
        reason = f"stored {counts['stored']} of {counts['rows']} rows"
    if reason is None:
        _publish_version(spark, target, version)
    return LoadReport(target, reason is None, counts, reason)


def publish_if_nonempty(spark: SparkSession, df: DataFrame, target: str,
                        schema: StructType) -> LoadReport:
    """Replace ``target`` only when the new load has rows; otherwise keep it."""
    return publish_checked(
        spark, df, target, schema,
        lambda counts, _: None if counts["rows"] > 0 else "no rows to publish",
    )


def publish_if_reconciled(spark: SparkSession, df: DataFrame, target: str,
                          schema: StructType, source_count: int) -> LoadReport:
    """Replace ``target`` only when source, produced and stored counts agree."""

    def check(counts: dict[str, int], _: DataFrame) -> str | None:
        counts["source"] = source_count
        if counts["rows"] != source_count:
            return f"produced {counts['rows']} rows for {source_count} source rows"
        return None

    return publish_checked(spark, df, target, schema, check)
