"""Payment behaviour reports: lateness rates, delay histogram, unpaid and orphan bills.

Lateness is measured exactly, in microseconds between the due and the payment
instants, so a payment one second late is late and a payment on the due
instant is not.  Every report is an aggregate over the deduplicated payments,
joined to visits on the visit id with both sides partitioned on it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.functions.columns import days_between_double, micros_between
from batchrules.functions.decisions import apply_decision_table
from batchrules.plans import PROCESS_DATE
from batchrules.plans.clinic.fines import distinct_payments, distinct_visits
from batchrules.sources.sinks import full_refresh
from batchrules.sources.tables import tables

# Rank error allowed for the quantile estimates (1% of the group size), and
# the accuracy handed to Spark's quantile sketch to stay well inside it.
QUANTILE_ACCURACY = 10_000


def bills(atencion: DataFrame, pago_atencion: DataFrame) -> DataFrame:
    """Distinct visits that have a payment row, with the visit's columns."""
    return distinct_payments(pago_atencion).join(
        distinct_visits(atencion).select("ate_id", "pac_run", "esp_id", "med_run",
                                         "fecha_atencion"), on="ate_id", how="inner")


def late_payment_rate_by_specialty(atencion: DataFrame, pago_atencion: DataFrame
                                   ) -> DataFrame:
    """Late, on-time and unpaid bills per specialty and due year, with the late share."""
    b = bills(atencion, pago_atencion)
    late = F.col("fecha_pago") > F.col("fecha_venc_pago")
    on_time = F.col("fecha_pago") <= F.col("fecha_venc_pago")
    out = b.groupBy(F.col("esp_id"), F.year("fecha_venc_pago").cast("int").alias("anio")).agg(
        F.count(F.lit(1)).alias("pagos"),
        F.count_if(late).alias("tarde"),
        F.count_if(on_time).alias("a_tiempo"),
        F.count_if(F.col("fecha_pago").isNull()).alias("impagos"),
    )
    decided = F.col("tarde") + F.col("a_tiempo")
    return out.select(
        F.col("esp_id").cast("int"), "anio", "pagos", "tarde", "a_tiempo", "impagos",
        F.when(decided == 0, F.lit(None).cast("double"))
        .otherwise(F.col("tarde").cast("double") / decided).alias("tasa_tarde"),
    )


def payment_delay_distribution(pago_atencion: DataFrame) -> DataFrame:
    """Payments per due year and delay bracket, unpaid bills included."""
    us = micros_between("fecha_venc_pago", "fecha_pago")
    day = 86_400_000_000
    tramo = apply_decision_table([
        (F.col("fecha_pago").isNull(), "impago"),
        (us < 0, "antes"),
        (us == 0, "al_vencer"),
        (us <= day, "0-1"),
        (us <= 7 * day, "1-7"),
        (us <= 30 * day, "7-30"),
        (us <= 365 * day, "30-365"),
    ], default="365+")
    return distinct_payments(pago_atencion).groupBy(
        F.year("fecha_venc_pago").cast("int").alias("anio"), tramo.alias("tramo")
    ).agg(F.count(F.lit(1)).alias("pagos"))


def unpaid_visits(atencion: DataFrame, pago_atencion: DataFrame, as_of: _dt.date
                  ) -> DataFrame:
    """Visits up to ``as_of`` not paid by the end of that day.

    ``'sin_registro'`` when the visit has no payment row, ``'impago'`` when its
    payment is missing or made after ``as_of``.
    """
    cutoff = _dt.datetime.combine(as_of + _dt.timedelta(days=1), _dt.time())
    visits = distinct_visits(atencion.where(F.col("fecha_atencion") <= F.lit(as_of)))
    pays = distinct_payments(pago_atencion).select(
        "ate_id", "fecha_venc_pago", "fecha_pago", F.lit(True).alias("_has_row"))
    joined = visits.join(pays, on="ate_id", how="left")
    motivo = (
        F.when(F.col("_has_row").isNull(), F.lit("sin_registro"))
        .when(F.col("fecha_pago").isNull()
              | (F.col("fecha_pago") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")),
              F.lit("impago"))
    )
    return joined.withColumn("motivo", motivo).where(F.col("motivo").isNotNull()).select(
        F.col("ate_id").cast("long"), F.col("pac_run").cast("long"),
        F.col("med_run").cast("long"), "fecha_atencion", "fecha_venc_pago", "motivo")


def orphan_payments(pago_atencion: DataFrame, atencion: DataFrame) -> DataFrame:
    """Distinct payment rows naming a visit absent from the visit table."""
    return distinct_payments(pago_atencion).join(
        atencion.select("ate_id"), on="ate_id", how="left_anti")


def write_payment_quarantine(pago_atencion: DataFrame, atencion: DataFrame,
                             quarantine_target: str, clean_target: str) -> None:
    """Write orphan payments apart from the payments whose visit exists."""
    full_refresh(orphan_payments(pago_atencion, atencion), quarantine_target)
    full_refresh(distinct_payments(pago_atencion).join(
        atencion.select("ate_id"), on="ate_id", how="left_semi"), clean_target)


def approx_days_late_quantiles(atencion: DataFrame, pago_atencion: DataFrame,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of days late per specialty, from a quantile sketch.

    Spark's sketch returns values that occur in the data, within a rank error
    of ``1 / accuracy`` of the group size, and merges map-side.
    """
    late = pago_atencion.where(F.col("fecha_pago") > F.col("fecha_venc_pago"))
    b = bills(atencion, late)
    d = days_between_double("fecha_pago", "fecha_venc_pago")
    q = F.percentile_approx(d, [0.5, 0.9], accuracy)
    return b.groupBy("esp_id").agg(F.count(F.lit(1)).alias("tarde"), q.alias("_q")).select(
        F.col("esp_id").cast("int"), "tarde",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def patient_payment_behaviour(atencion: DataFrame, pago_atencion: DataFrame) -> DataFrame:
    """Per patient: bills, late and unpaid ones, and mean and worst days late."""
    b = bills(atencion, pago_atencion)
    late = F.col("fecha_pago") > F.col("fecha_venc_pago")
    d = F.when(late, days_between_double("fecha_pago", "fecha_venc_pago"))
    return b.groupBy("pac_run").agg(
        F.count(F.lit(1)).alias("cuentas"),
        F.count_if(late).alias("tarde"),
        F.count_if(F.col("fecha_pago").isNull()).alias("impagas"),
        F.avg(d).alias("dias_promedio_tarde"),
        F.max(d).alias("max_dias_tarde"),
    ).select(F.col("pac_run").cast("long"), "cuentas", "tarde", "impagas",
             "dias_promedio_tarde", "max_dias_tarde")


# --- queries over a folder of tables ----------------------------------------------


def late_payment_rate_by_specialty_query(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return late_payment_rate_by_specialty(t.atencion, t.pago_atencion)


def payment_delay_distribution_query(spark: SparkSession, path: str) -> DataFrame:
    return payment_delay_distribution(tables(spark, path).pago_atencion)


def unpaid_visits_query(spark: SparkSession, path: str,
                        as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return unpaid_visits(t.atencion, t.pago_atencion, as_of)


def orphan_payments_query(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return orphan_payments(t.pago_atencion, t.atencion)


def approx_days_late_quantiles_query(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return approx_days_late_quantiles(t.atencion, t.pago_atencion)


def patient_payment_behaviour_query(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return patient_payment_behaviour(t.atencion, t.pago_atencion)
