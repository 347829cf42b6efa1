"""Loyalty points from the credit a customer requested in the prior year.

Plan: the credit facts are filtered to the year inside the Parquet scan,
repeated loads are removed on the credit key, and amounts are summed per
customer *before* joining the customer and type tables, so the joins see one
row per customer however many credits a heavy borrower holds.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.functions.columns import format_run_spaced, in_year
from batchrules.functions.rules import full_name, points_award
from batchrules.operators.relational import filter_keys, lookup_failures
from batchrules.plans import PROCESS_DATE
from batchrules.session import new_work_path
from batchrules.sources.schemas import OUTPUT_SCHEMAS
from batchrules.sources.sinks import append_rows
from batchrules.sources.tables import scan_table, tables

TOTAL_TYPE = "decimal(20,0)"


def distinct_credits(credito_cliente: DataFrame) -> DataFrame:
    """Credit requests with repeated loads removed (copies share the credit key)."""
    return credito_cliente.dropDuplicates(["nro_solic_credito"])


def credit_totals(credito_cliente: DataFrame, year: int | None = None,
                  by_year: bool = False) -> DataFrame:
    """Per customer (and year), the summed amount and the number of credits.

    The total is NULL when every amount is NULL.
    """
    credits = credito_cliente
    if year is not None:
        credits = credits.where(in_year("fecha_solic_cred", year))
    credits = distinct_credits(credits)
    keys = [F.col("nro_cliente")]
    if by_year:
        keys.append(F.year("fecha_solic_cred").cast("int").alias("anio"))
    return credits.groupBy(*keys).agg(
        F.sum("monto_solicitado").cast(TOTAL_TYPE).alias("monto_solic_creditos"),
        F.count(F.lit(1)).alias("creditos"),
    )


def _customers_with_type(cliente: DataFrame, tipo_cliente: DataFrame) -> DataFrame:
    return cliente.join(tipo_cliente, on="cod_tipo_cliente", how="inner")


def loyalty_points(cliente: DataFrame, tipo_cliente: DataFrame, credito_cliente: DataFrame,
                   as_of: _dt.date, runs: Sequence[int] | DataFrame | None = None
                   ) -> DataFrame:
    """One row per customer with a credit requested in the year before ``as_of``.

    ``runs`` restricts the customers to some national ids; ``None`` means all.
    Points are ``floor(total / 100000)`` times the rate of the customer type
    and amount band, NULL when the total is NULL.
    """
    customers = cliente if runs is None else filter_keys(cliente, runs, "numrun")
    return _awards(customers, tipo_cliente, credito_cliente, as_of).drop("numrun")


def _awards(customers: DataFrame, tipo_cliente: DataFrame, credito_cliente: DataFrame,
            as_of: _dt.date) -> DataFrame:
    """The rows of ``cliente_todosuma`` that ``customers`` earn, led by their RUN."""
    totals = credit_totals(credito_cliente, as_of.year - 1)
    joined = _customers_with_type(customers, tipo_cliente).join(
        totals, on="nro_cliente", how="inner")
    return joined.select(
        F.col("numrun").cast("long"),
        F.col("nro_cliente").cast("long"),
        format_run_spaced("numrun", "dvrun").alias("run_cliente"),
        full_name("pnombre", "snombre", "appaterno", "apmaterno").alias("nombre_cliente"),
        F.col("nombre_tipo_cliente").alias("tipo_cliente"),
        F.col("monto_solic_creditos"),
        points_award("nombre_tipo_cliente", "monto_solic_creditos").alias(
            "monto_pesos_todosuma"),
    )


def loyalty_points_for_runs(cliente: DataFrame, tipo_cliente: DataFrame,
                            credito_cliente: DataFrame, runs: DataFrame, as_of: _dt.date
                            ) -> DataFrame:
    """One row per RUN listed in ``runs`` (column ``numrun``): served, or why not.

    ``estado`` is ``'otorgado'`` if exactly one customer with that RUN, a known
    type and a prior-year credit exists; the other columns are then that
    customer's row of ``cliente_todosuma``.  It is ``'sin_datos'`` for none and
    ``'varios'`` for several, and the other columns are NULL.
    """
    listed = runs.select(F.col("numrun").cast("long")).distinct()
    awards = _awards(filter_keys(cliente, listed, "numrun"), tipo_cliente, credito_cliente, as_of)
    row = F.struct(*[c for c in awards.columns if c != "numrun"])
    per_run = awards.groupBy("numrun").agg(F.count(F.lit(1)).alias("_n"), F.first(row).alias("_row"))
    only = F.when(F.col("_n") == 1, F.col("_row"))
    return listed.join(per_run, on="numrun", how="left").withColumn("_row", only).select(
        "numrun",
        F.when(F.col("_n").isNull(), "sin_datos").when(F.col("_n") == 1, "otorgado")
        .otherwise("varios").alias("estado"),
        "_row.*")


def loyalty_points_history(cliente: DataFrame, tipo_cliente: DataFrame,
                           credito_cliente: DataFrame) -> DataFrame:
    """The points rule applied to every calendar year of each customer's credits."""
    totals = credit_totals(credito_cliente, by_year=True)
    joined = _customers_with_type(cliente, tipo_cliente).join(
        totals, on="nro_cliente", how="inner")
    return joined.select(
        F.col("nro_cliente").cast("long"),
        F.col("anio"),
        F.col("nombre_tipo_cliente").alias("tipo_cliente"),
        F.col("monto_solic_creditos"),
        points_award("nombre_tipo_cliente", "monto_solic_creditos").alias(
            "monto_pesos_todosuma"),
    )


def loyalty_run_lookup_failures(cliente: DataFrame, tipo_cliente: DataFrame,
                                credito_cliente: DataFrame, as_of: _dt.date,
                                runs: DataFrame | None = None) -> DataFrame:
    """National ids for which a single-RUN points lookup would fail.

    A lookup matches customers with that RUN, a known type and a prior-year
    credit.  ``reason`` is ``'none'`` for no match and ``'several'`` for more
    than one.  ``runs`` (a frame with ``numrun``) defaults to every RUN.
    """
    year_credits = distinct_credits(
        credito_cliente.where(in_year("fecha_solic_cred", as_of.year - 1))
    ).select("nro_cliente")
    qualifying = (
        cliente.join(tipo_cliente.select("cod_tipo_cliente"), on="cod_tipo_cliente",
                     how="left_semi")
        .join(year_credits, on="nro_cliente", how="left_semi")
        .select("numrun", "nro_cliente")
    )
    requests = runs if runs is not None else cliente.select("numrun")
    failed = lookup_failures(requests.select("numrun"), qualifying, "numrun")
    return failed.select(
        F.col("numrun").cast("long"),
        F.col("matches").cast("long"),
        F.when(F.col("matches") == 0, F.lit("none")).otherwise(F.lit("several")).alias("reason"),
    )


def loyalty_points_by_type(cliente: DataFrame, tipo_cliente: DataFrame,
                           credito_cliente: DataFrame, as_of: _dt.date) -> DataFrame:
    """What a run of the points rule awards per customer type.

    Customers, summed credit and points per type, and customers whose points
    are NULL because every amount was missing.
    """
    points = loyalty_points(cliente, tipo_cliente, credito_cliente, as_of)
    return points.groupBy("tipo_cliente").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("monto_solic_creditos").cast("decimal(30,0)").alias("monto_solic_creditos"),
        F.sum("monto_pesos_todosuma").cast("long").alias("monto_pesos_todosuma"),
        F.count_if(F.col("monto_pesos_todosuma").isNull()).alias("sin_puntos"),
    )


def publish_loyalty_points(points: DataFrame, target: str) -> None:
    """Append the awarded points to the ``cliente_todosuma`` table at ``target``.

    Appends without a duplicate check: a second run for the same year adds
    the rows again.
    """
    append_rows(points, target, OUTPUT_SCHEMAS["cliente_todosuma"])


def award_points_for_runs(cliente: DataFrame, tipo_cliente: DataFrame, credito_cliente: DataFrame,
                          runs: DataFrame, as_of: _dt.date, target: str) -> DataFrame:
    """Append the points of every RUN that can be served to ``target``; report on all.

    Returns one row per listed RUN with its ``estado``, customer and amounts.
    A RUN that cannot be served appends nothing and stops no other.
    """
    # Stored once, so that the rows appended and those reported are the same.
    outcome = loyalty_points_for_runs(cliente, tipo_cliente, credito_cliente, runs, as_of) \
        .checkpoint(eager=True)
    publish_loyalty_points(outcome.where(F.col("estado") == "otorgado"), target)
    return outcome.select("numrun", "estado", "nro_cliente", "monto_solic_creditos",
                          "monto_pesos_todosuma")


# --- queries over a folder of tables ----------------------------------------------


def loyalty_points_query(spark: SparkSession, path: str, as_of: _dt.date = PROCESS_DATE
                         ) -> DataFrame:
    t = tables(spark, path)
    return loyalty_points(t.cliente, t.code_table("tipo_cliente"), t.credito_cliente, as_of)


def loyalty_points_published_query(spark: SparkSession, path: str,
                                   as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    """The table of awarded points after one run was appended to a new, empty one."""
    target = new_work_path(spark, "cliente_todosuma")
    publish_loyalty_points(loyalty_points_query(spark, path, as_of), target)
    return scan_table(spark, target, OUTPUT_SCHEMAS["cliente_todosuma"])


def loyalty_points_by_type_query(spark: SparkSession, path: str,
                                 as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return loyalty_points_by_type(t.cliente, t.code_table("tipo_cliente"), t.credito_cliente,
                                  as_of)


def loyalty_points_history_query(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return loyalty_points_history(t.cliente, t.code_table("tipo_cliente"), t.credito_cliente)


def loyalty_run_lookup_failures_query(spark: SparkSession, path: str,
                                      as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return loyalty_run_lookup_failures(t.cliente, t.code_table("tipo_cliente"),
                                       t.credito_cliente, as_of)
