"""Loyalty points kept current while credits are registered, corrected and cancelled.

Changes come in numbered batches.  Each states a credit's amount before and
after it, so a correction or cancellation takes back what was counted.  A batch
is added up per customer and booked: one row for every customer it touches, with
the credit total and the points before and after.  A customer's last booking is
the stored partial aggregate from which the next batch goes on, so a batch never
reads old credits and rewrites no earlier booking.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.functions.rules import points_award
from batchrules.operators.relational import filter_keys, latest_per_key

# The table of complete batches, beside their folders.
BOOKED = "_lotes"
BOOKINGS = ("lote int, nro_cliente long, total_antes decimal(20,0), total decimal(20,0), "
            "puntos_antes long, puntos_despues long")


def _booked(spark: SparkSession, target: str) -> dict[int, str]:
    """Folder of every batch booked so far; the list grows by a row a batch."""
    try:
        done = spark.read.schema("lote int, carpeta string").parquet(f"{target.rstrip('/')}/{BOOKED}")
        return dict(done.groupBy("lote").agg(F.min("carpeta")).collect())
    except AnalysisException:
        return {}


def _read(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    return spark.read.schema(BOOKINGS).parquet(*folders) if folders else spark.createDataFrame([], BOOKINGS)


def bookings(spark: SparkSession, target: str) -> DataFrame:
    """All bookings: one row for every batch and customer it touched."""
    return _read(spark, list(_booked(spark, target).values()))


def book_changes(changes: DataFrame, cliente: DataFrame, tipo_cliente: DataFrame, target: str, batch: int) -> bool:
    """Book one batch of ``changes``; ``False`` if it was booked already.

    ``changes`` has ``nro_cliente``, ``monto_anterior`` and ``monto_nuevo``; NULL
    amounts count as 0.  Batches are booked in ascending order from 1.  A batch
    becomes visible at once when it is complete, so one that is repeated after a
    stop counts once.  Customers who are unknown or of an unknown type are left out.
    """
    spark = changes.sparkSession
    done = _booked(spark, target)
    if batch in done:
        return False
    zero = F.lit(0)
    change = F.coalesce("monto_nuevo", zero) - F.coalesce("monto_anterior", zero)
    touched = changes.groupBy("nro_cliente").agg(F.sum(change).alias("_change"))
    standing = filter_keys(_read(spark, [f for b, f in done.items() if b < batch]), touched, "nro_cliente")
    before = latest_per_key(standing.select("nro_cliente", "lote", "total", "puntos_despues"), "nro_cliente", "lote") \
        .select("nro_cliente", F.col("total").alias("_total"), F.col("puntos_despues").alias("_points"))
    total = (F.coalesce("_total", zero) + F.col("_change")).cast("decimal(20,0)")
    booked = touched.join(before, on="nro_cliente", how="left") \
        .join(cliente.select("nro_cliente", "cod_tipo_cliente"), on="nro_cliente") \
        .join(tipo_cliente, on="cod_tipo_cliente") \
        .select(F.lit(batch).cast("int").alias("lote"), F.col("nro_cliente").cast("long"),
                F.coalesce("_total", zero).cast("decimal(20,0)").alias("total_antes"), total.alias("total"),
                F.coalesce("_points", zero).cast("long").alias("puntos_antes"),
                points_award("nombre_tipo_cliente", total).alias("puntos_despues"))
    folder = f"{target.rstrip('/')}/lote={batch}-{uuid.uuid4().hex[:8]}"
    booked.write.parquet(folder)
    spark.createDataFrame([(batch, folder)], "lote int, carpeta string").coalesce(1) \
        .write.mode("append").parquet(f"{target.rstrip('/')}/{BOOKED}")
    return True


def points_changes(spark: SparkSession, target: str) -> DataFrame:
    """Per batch and customer whose points it changed: points before and after."""
    return bookings(spark, target).where("puntos_antes <> puntos_despues") \
        .select("lote", "nro_cliente", "puntos_antes", "puntos_despues")
