"""How fast bills are paid, how many patients come, and which doctors share them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchrules.functions.columns import month_start
from batchrules.operators.relational import tasks_for
from batchrules.plans import PROCESS_DATE
from batchrules.plans.clinic.fines import distinct_payments, distinct_visits
from batchrules.session import new_work_path
from batchrules.sources.tables import tables

SHARED_CARE_DAYS = 30
# Summaries of 2^13 registers: a relative standard error of about 1.2%.
SKETCH_SIZE = 13


# --- bills ------------------------------------------------------------------------


def bill_payment_curve(atencion: DataFrame, pago_atencion: DataFrame, as_of: _dt.date) -> DataFrame:
    """Share of each year's visit bills paid within each number of days (product-limit estimate).

    A bill still open on ``as_of`` counts as pending for as long as it has been
    open, so recent bills do not pull the share down.  Bills are counted per year
    and day first, which leaves a small table for the running products.
    """
    tasks = tasks_for(atencion.count() + pago_atencion.count(), atencion.sparkSession)
    visits = distinct_visits(atencion.where(F.col("fecha_atencion") <= F.lit(as_of)).select("ate_id", "fecha_atencion")
                             .repartition(tasks, "ate_id"))
    payments = distinct_payments(pago_atencion.select("ate_id", "fecha_pago").repartition(tasks, "ate_id"))
    paid_on = F.col("fecha_pago").cast("date")
    paid = F.coalesce(paid_on <= F.lit(as_of), F.lit(False))
    days = F.greatest(F.datediff(F.when(paid, paid_on).otherwise(F.lit(as_of)), "fecha_atencion"), F.lit(0))
    per_day = payments.join(visits, on="ate_id") \
        .groupBy(F.year("fecha_atencion").alias("anio"), days.alias("dias")) \
        .agg(F.count(F.lit(1)).alias("_bills"), F.count_if(paid).alias("pagadas"))
    later = Window.partitionBy("anio").orderBy(F.desc("dias"))
    earlier = Window.partitionBy("anio").orderBy("dias")
    return per_day.withColumn("pendientes", F.sum("_bills").over(later)).where("pagadas > 0").select(
        F.col("anio").cast("int"), F.col("dias").cast("int"), F.col("pendientes").cast("long"), F.col("pagadas").cast("long"),
        (1 - F.product(1 - F.col("pagadas") / F.col("pendientes")).over(earlier)).alias("proporcion_pagada"))


# --- distinct patients ---------------------------------------------------------------


def add_daily_summaries(atencion: DataFrame, target: str) -> None:
    """Append a small summary of the distinct patients of every day of ``atencion`` to ``target``.

    Days stored earlier stay as they are; visits of such a day that arrive later
    add another summary of it, which merges with the first.
    """
    atencion.groupBy("fecha_atencion").agg(F.hll_sketch_agg("pac_run", F.lit(SKETCH_SIZE)).alias("resumen")) \
        .write.mode("append").parquet(target)


def distinct_patients(summaries: DataFrame, first: _dt.date, last: _dt.date) -> int:
    """Estimated distinct patients from ``first`` to ``last``, from daily summaries alone."""
    merged = summaries.where(F.col("fecha_atencion").between(F.lit(first), F.lit(last))) \
        .agg(F.hll_sketch_estimate(F.hll_union_agg("resumen")).alias("n"))
    return merged.first()["n"] or 0


def distinct_patients_by_month_range(summaries: DataFrame) -> DataFrame:
    """Estimated distinct patients of every span of months between the first and the last day stored.

    Summaries are merged per month, then added month by month for every first
    month, so each span costs one merge.
    """
    months = summaries.groupBy(month_start("fecha_atencion").alias("mes")).agg(F.hll_union_agg("resumen").alias("resumen"))
    limits = months.agg(F.min("mes").alias("_first"), F.max("mes").alias("_last")).where("_first is not null")
    every = limits.select(F.explode(F.expr("sequence(_first, _last, interval 1 month)")).alias("desde"), "_last")
    spans = every.select("desde", F.explode(F.expr("sequence(desde, _last, interval 1 month)")).alias("hasta"))
    so_far = Window.partitionBy("desde").orderBy("hasta").rowsBetween(Window.unboundedPreceding, 0)
    return spans.join(months, on=F.col("hasta") == F.col("mes"), how="left").select(
        "desde", "hasta", F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("resumen").over(so_far)), F.lit(0))
        .cast("long").alias("pacientes_aprox"))


# --- shared care -----------------------------------------------------------------------


def doctor_shared_patients(atencion: DataFrame, days: int = SHARED_CARE_DAYS) -> DataFrame:
    """Pairs of doctors with patients whom both saw within ``days`` days, and who came first.

    Visits meet by patient and stretch of ``days`` days, so a visit is compared
    only with those of its own stretch and the next one.
    """
    visits = atencion.select("pac_run", "med_run", "fecha_atencion").distinct() \
        .withColumn("_stretch", F.floor(F.unix_date("fecha_atencion") / days))
    later = visits.select(
        "pac_run", F.col("med_run").alias("_next"), F.col("fecha_atencion").alias("_day"),
        F.explode(F.array(F.col("_stretch"), F.col("_stretch") - 1)).alias("_stretch"))
    gap = F.datediff("_day", "fecha_atencion")
    a, b = F.least("med_run", "_next"), F.greatest("med_run", "_next")
    seen = visits.join(later, on=["pac_run", "_stretch"]) \
        .where((F.col("med_run") != F.col("_next")) & gap.between(0, days)) \
        .groupBy(a.alias("med_run_a"), b.alias("med_run_b"), "pac_run").agg(
            F.bool_or((gap > 0) & (F.col("med_run") < F.col("_next"))).alias("_ab"),
            F.bool_or((gap > 0) & (F.col("med_run") > F.col("_next"))).alias("_ba"))
    return seen.groupBy("med_run_a", "med_run_b").agg(
        F.count(F.lit(1)).alias("pacientes"), F.count_if("_ab").alias("a_luego_b"), F.count_if("_ba").alias("b_luego_a"))


# --- queries over a folder of tables ---------------------------------------------------


def bill_payment_curve_query(spark: SparkSession, path: str, as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return bill_payment_curve(t.atencion, t.pago_atencion, as_of)


def distinct_patients_by_month_range_query(spark: SparkSession, path: str) -> DataFrame:
    stored = new_work_path(spark, "daily_patients")
    add_daily_summaries(tables(spark, path).atencion, stored)
    return distinct_patients_by_month_range(spark.read.parquet(stored))


def doctor_shared_patients_query(spark: SparkSession, path: str) -> DataFrame:
    return doctor_shared_patients(tables(spark, path).atencion)
