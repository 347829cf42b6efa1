"""Instalment deferral: extend requested credits by ``n`` monthly instalments.

A request names a credit and ``n``.  The credit's highest-numbered instalment
is its *last* one.  ``c`` is the owner's count of distinct credits requested
in the year before the processing date:

* ``c = 0``: nothing changes;
* ``c >= 1``: ``n`` instalments are appended after the last one (none when
  ``n <= 0``), each one month after the previous, month ends kept, valued at
  the last value times the credit code's factor, rounded half up;
* ``c > 1``: the last instalment is also settled: paid on its due date for
  its value.

Requests that cannot be processed are returned with a reason instead of
stopping the run.  The result is the whole new instalment table, meant to be
written to a new location so the input stays intact for a rerun.

Plan: the instalments are deduplicated on their key, which hash-partitions
them on ``(credit, number)``; the settlement join uses the same key, so it
adds no exchange.  Requests meet the instalments through a semi join, and the
per-owner credit counts are aggregated before they are joined.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.functions.columns import in_year, step_months
from batchrules.functions.rules import deferral_action, deferral_factor, full_name
from batchrules.operators.relational import extend_schedule, latest_per_key
from batchrules.plans import PROCESS_DATE
from batchrules.plans.bank.loyalty import distinct_credits
from batchrules.plans.bank.portfolio import distinct_installments
from batchrules.session import new_work_path
from batchrules.sources.schemas import OUTPUT_SCHEMAS
from batchrules.sources.sinks import conform, full_refresh, update_matching
from batchrules.sources.tables import scan_table, tables

INSTALMENT_COLUMNS = OUTPUT_SCHEMAS["cuota_credito_cliente"].fieldNames()

# Reasons a request is rejected, in the order they are tested.
REJECT_NO_INSTALMENTS = "no_instalments"
REJECT_NO_CREDIT = "no_credit"
REJECT_NO_CUSTOMER = "no_customer"
REJECT_NULL_N = "null_n"
REJECT_REPEATED = "repeated_request"


@dataclass
class DeferralResult:
    """The new instalment table, one summary row per accepted request, and rejects."""

    instalments: DataFrame
    summary: DataFrame
    rejects: DataFrame


def _requests(requests: DataFrame) -> DataFrame:
    """Distinct requests, flagged when one credit is asked with different ``n``."""
    req = requests.select(F.col("nro_solic_credito").cast("long"),
                          F.col("n").cast("int")).distinct()
    per_credit = req.groupBy("nro_solic_credito").agg(F.count(F.lit(1)).alias("_asks"))
    return req.join(per_credit, on="nro_solic_credito", how="inner")


def defer_installments(cuotas: DataFrame, credito_cliente: DataFrame, cliente: DataFrame,
                       requests: DataFrame, as_of: _dt.date) -> DeferralResult:
    """Apply a table of deferral requests ``(nro_solic_credito, n)`` in one run."""
    req = _requests(requests)
    unique = distinct_installments(cuotas)
    # Restrict to requested credits before deduplicating: a small request table
    # is broadcast, and a large one partitions the instalments by credit, which
    # the deduplication and the latest-row aggregate then reuse.
    requested = distinct_installments(
        cuotas.join(req.select("nro_solic_credito"), on="nro_solic_credito", how="left_semi"))
    last = latest_per_key(requested, "nro_solic_credito", "nro_cuota").select(
        "nro_solic_credito",
        F.col("nro_cuota").alias("_last_no"),
        F.col("fecha_venc_cuota").alias("_last_due"),
        F.col("valor_cuota").alias("_last_value"),
    )
    credits = distinct_credits(credito_cliente)
    owners = credits.select("nro_solic_credito", "nro_cliente", "cod_credito")
    customers = cliente.select("nro_cliente", "pnombre", "appaterno",
                               F.lit(True).alias("_customer")).dropDuplicates(["nro_cliente"])

    year_counts = distinct_credits(
        credito_cliente.where(in_year("fecha_solic_cred", as_of.year - 1))
    ).groupBy("nro_cliente").agg(F.count(F.lit(1)).alias("_c"))
    reason = (
        F.when(F.col("_last_no").isNull(), F.lit(REJECT_NO_INSTALMENTS))
        .when(F.col("_credit").isNull(), F.lit(REJECT_NO_CREDIT))
        .when(F.col("_customer").isNull(), F.lit(REJECT_NO_CUSTOMER))
        .when(F.col("n").isNull(), F.lit(REJECT_NULL_N))
        .when(F.col("_asks") > 1, F.lit(REJECT_REPEATED))
    )
    # One row per request with everything the run decides for it.  It is
    # checkpointed once (requests are few next to the instalments), so the
    # rejects, settlements, new instalments and summary all read the same
    # stored rows instead of re-running the lookups.
    checked = (
        req.join(last, on="nro_solic_credito", how="left")
        .join(owners.withColumn("_credit", F.lit(True)), on="nro_solic_credito", how="left")
        .join(customers, on="nro_cliente", how="left")
        .join(year_counts, on="nro_cliente", how="left")
        .withColumn("_reason", reason)
        .withColumn("_c", F.coalesce(F.col("_c"), F.lit(0)).cast("long"))
        .withColumn("_factor", deferral_factor("cod_credito", "n"))
        .withColumn("_extends", (F.col("_c") >= 1) & (F.col("n") > 0))
        .checkpoint(eager=True)
    )
    rejects = checked.where(F.col("_reason").isNotNull()).select(
        "nro_solic_credito", "n", F.col("_reason").alias("reason"))
    accepted = checked.where(F.col("_reason").isNull())

    # New instalments, one per step i = 1..n.
    extended = extend_schedule(
        accepted.where(F.col("_c") >= 1).select(
            "nro_solic_credito", "n", "_factor", "_last_value",
            F.col("_last_no").alias("nro_cuota"), F.col("_last_due").alias("fecha_venc_cuota")),
        "n", "nro_cuota", "fecha_venc_cuota")
    new_rows = extended.select(
        "nro_solic_credito", "nro_cuota", "fecha_venc_cuota",
        F.round(F.col("_last_value") * F.col("_factor"), 0).cast("decimal(10,0)")
        .alias("valor_cuota"),
        F.lit(None).cast("date").alias("fecha_pago_cuota"),
        F.lit(None).cast("decimal(10,0)").alias("monto_pagado"),
    )

    # Settlement of the last instalment for repeat borrowers.
    settle = accepted.where(F.col("_c") > 1).select(
        "nro_solic_credito", F.col("_last_no").alias("nro_cuota"),
        F.col("_last_due").alias("fecha_pago_cuota"), F.col("_last_value").alias("monto_pagado"))
    settled = update_matching(unique, settle, ["nro_solic_credito", "nro_cuota"])
    instalments = conform(settled.unionByName(new_rows), OUTPUT_SCHEMAS["cuota_credito_cliente"])

    summary = accepted.select(
        F.col("nro_solic_credito").cast("long"),
        F.col("nro_cliente").cast("long"),
        full_name("pnombre", "appaterno").alias("nombre_cliente"),
        F.col("_c").alias("total_creditos"),
        F.col("cod_credito").cast("int"),
        F.col("_factor").alias("interes"),
        F.col("_last_value").alias("valor_cuota"),
        F.when(F.col("_extends"), F.col("_last_no") + F.col("n")).otherwise(F.col("_last_no"))
        .cast("int").alias("nro_ultima_cuota"),
        F.when(F.col("_extends"), step_months(F.col("_last_due"), F.col("n")))
        .otherwise(F.col("_last_due")).alias("fecha_ultima_cuota"),
        deferral_action("_c").alias("accion"),
    )
    return DeferralResult(instalments, summary, rejects)


def write_deferral(result: DeferralResult, target: str) -> None:
    """Publish the new instalment table, then its summary and rejects, under ``target``.

    Settlements and new instalments are in the same files of one version of
    ``cuota_credito_cliente``, so they become current together; the input
    table is never touched.
    """
    full_refresh(result.instalments, f"{target}/cuota_credito_cliente")
    full_refresh(result.summary, f"{target}/resumen")
    full_refresh(result.rejects, f"{target}/rechazos")


def sequential_deferrals(spark: SparkSession, cuotas: DataFrame, credito_cliente: DataFrame,
                         cliente: DataFrame, rounds: Sequence[DataFrame], as_of: _dt.date,
                         work_dir: str | None = None) -> DataFrame:
    """Apply rounds of requests in order, each reading the instalments the previous one wrote.

    Only the instalments of credits that some round names go through the
    rounds; all others are added to the result as they are.  Each round is
    written to a new folder under ``work_dir`` (the shared checkpoint folder by
    default) and read back, which cuts the plan's lineage: round ``k`` depends
    on a stored table, not on ``k`` stacked plans, and a lost executor only
    repeats the current round.  Returns the table after the last round.
    """
    schema = OUTPUT_SCHEMAS["cuota_credito_cliente"]
    if not rounds:
        return conform(distinct_installments(cuotas), schema)
    base = f"{work_dir}/{uuid.uuid4().hex}" if work_dir else new_work_path(
        spark, "sequential_deferrals")
    requested = reduce(DataFrame.unionByName, [r.select("nro_solic_credito") for r in rounds]) \
        .distinct().checkpoint(eager=True)
    current = cuotas.join(requested, on="nro_solic_credito", how="left_semi")
    for k, requests in enumerate(rounds, start=1):
        result = defer_installments(current, credito_cliente, cliente, requests, as_of)
        path = f"{base}/round={k}"
        result.instalments.write.mode("errorifexists").parquet(path)
        current = scan_table(spark, path, schema)
    untouched = cuotas.join(requested, on="nro_solic_credito", how="left_anti")
    return conform(distinct_installments(untouched), schema).unionByName(current)


def request_rounds(solicitud_postergacion: DataFrame) -> list[DataFrame]:
    """The deferral requests of each round, in order of the rounds' numbers."""
    numbers = solicitud_postergacion.select("ronda").where("ronda is not null").distinct().collect()
    return [
        solicitud_postergacion.where(F.col("ronda") == number).select(
            "nro_solic_credito", F.col("cantidad_cuotas").alias("n"))
        for (number,) in sorted(numbers)
    ]


def sequential_deferrals_query(spark: SparkSession, path: str, as_of: _dt.date = PROCESS_DATE
                               ) -> DataFrame:
    """The instalment table after all rounds of ``solicitud_postergacion``."""
    t = tables(spark, path)
    return sequential_deferrals(spark, t.cuota_credito_cliente, t.credito_cliente, t.cliente,
                                request_rounds(t.solicitud_postergacion), as_of)
