"""Merging of customers that are registered several times under one national id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.plans.bank.loyalty import distinct_credits
from batchrules.session import new_work_path
from batchrules.sources.sinks import refresh_together
from batchrules.sources.tables import tables


def replaced_numbers(cliente: DataFrame) -> DataFrame:
    """Customer numbers that give way to the smallest one of the same RUN.

    Returns ``nro_cliente`` and ``kept``; numbers that stay are left out, so
    the result is as small as the number of double registrations.
    """
    kept = cliente.where(F.col("numrun").isNotNull()).groupBy("numrun").agg(
        F.min("nro_cliente").alias("kept"))
    return cliente.select("nro_cliente", "numrun").join(kept, on="numrun") \
        .where(F.col("nro_cliente") != F.col("kept")).select("nro_cliente", "kept").distinct()


def merge_duplicate_customers(cliente: DataFrame, credito_cliente: DataFrame
                              ) -> tuple[DataFrame, DataFrame]:
    """The customer table with one row per RUN, and the credits under the kept numbers.

    A kept customer's row stays as stored.  Credits gain
    ``nro_cliente_original``; owners missing from ``cliente`` keep their number.
    """
    replaced = replaced_numbers(cliente).checkpoint(eager=True)
    customers = cliente.join(replaced, on="nro_cliente", how="left_anti")
    credits = distinct_credits(credito_cliente).join(replaced, on="nro_cliente", how="left").select(
        F.col("nro_solic_credito").cast("long"),
        F.coalesce("kept", "nro_cliente").cast("long").alias("nro_cliente"),
        F.col("nro_cliente").cast("long").alias("nro_cliente_original"),
        "cod_credito", "fecha_solic_cred", "monto_solicitado")
    return customers, credits


def write_merged_customers(cliente: DataFrame, credito_cliente: DataFrame, target: str) -> str:
    """Publish both merged tables under ``target`` in one step; returns their folder.

    The folder holds ``cliente`` and ``credito_cliente``; the inputs stay as they are.
    """
    customers, credits = merge_duplicate_customers(cliente, credito_cliente)
    return refresh_together({"cliente": customers, "credito_cliente": credits}, target)


def merge_duplicate_customers_query(spark: SparkSession, path: str) -> DataFrame:
    """The credit table after a merge that was written to a new folder."""
    t = tables(spark, path)
    written = write_merged_customers(t.cliente, t.credito_cliente,
                                     new_work_path(spark, "merged_customers"))
    return spark.read.parquet(f"{written}/credito_cliente")
