"""Late-payment fines and the reports built on them.

A payment is fined when it was made after its due instant in the fine year.
The fine is the specialty's daily rate times the exact days late (fractions of
a day count) times an age discount, rounded half up to cents.

Plan: payments are filtered (late, paid in the year) inside the scan and
deduplicated on the visit id; visits are deduplicated on the same id, so both
sides arrive hash-partitioned on ``ate_id`` and the join adds no exchange.
The specialty catalogue is broadcast after a size check; the patient join is
left to Spark, which broadcasts or sort-merges it by the sizes it sees and
splits a skewed patient across tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.functions.columns import in_year, micros_between, month_start, whole_years
from batchrules.functions.decisions import classify_bands
from batchrules.functions.rules import (
    AGE_BAND_LABELS,
    daily_fine_rate,
    days_late_rounded,
    fine_amount_from_micros,
    full_name,
    senior_factor,
    undiscounted_fine_from_micros,
)
from batchrules.operators.relational import assign_ordered_ids, collect_ordered, rank_top
from batchrules.plans import PROCESS_DATE
from batchrules.sources.schemas import OUTPUT_SCHEMAS
from batchrules.sources.sinks import LoadReport, publish_if_nonempty
from batchrules.sources.tables import tables

MONEY_TOTAL = "decimal(28,2)"


def distinct_visits(atencion: DataFrame) -> DataFrame:
    """Visits with repeated loads removed (copies share the visit id)."""
    return atencion.dropDuplicates(["ate_id"])


def distinct_payments(pago_atencion: DataFrame) -> DataFrame:
    """Payments with repeated loads removed (copies share the visit id)."""
    return pago_atencion.dropDuplicates(["ate_id"])


def visit_details(paciente: DataFrame, atencion: DataFrame, especialidad: DataFrame
                  ) -> DataFrame:
    """Each distinct visit with its patient and specialty name, keyed by ``ate_id``."""
    visits = distinct_visits(atencion).select("ate_id", "pac_run", "esp_id")
    return (
        visits.join(paciente, on="pac_run", how="inner")
        .join(especialidad.select("esp_id", F.col("nombre").alias("especialidad_atencion")),
              on="esp_id", how="inner")
    )


def with_fine_columns(joined: DataFrame, run_date: Column) -> DataFrame:
    """Age, factor, rate, days late and amount of payments joined to their visits."""
    micros = micros_between("fecha_venc_pago", "fecha_pago")
    return (
        joined.withColumn("_micros", micros)
        .withColumn("edad", whole_years("fecha_nacimiento", run_date))
        .withColumn("factor", senior_factor("edad"))
        .withColumn("tarifa", daily_fine_rate("esp_id"))
        .withColumn("dias_morosidad", days_late_rounded("_micros"))
        .withColumn("monto_multa", fine_amount_from_micros("tarifa", "_micros", "factor"))
        .withColumn("pac_nombre", full_name("pnombre", "snombre", "apaterno", "amaterno"))
    )


def late_payments(pago_atencion: DataFrame, year: int | None) -> DataFrame:
    """Distinct payments made after their due instant, in ``year`` if given."""
    late = pago_atencion.where(F.col("fecha_pago") > F.col("fecha_venc_pago"))
    if year is not None:
        late = late.where(in_year("fecha_pago", year))
    return distinct_payments(late)


def fine_rows(paciente: DataFrame, atencion: DataFrame, pago_atencion: DataFrame,
              especialidad: DataFrame, as_of: _dt.date | None = None,
              year: int | None = None) -> DataFrame:
    """One row per fined visit with every input and intermediate of its fine.

    With ``as_of`` the fine year is the year before it.  With neither argument
    every payment year is fined, each as if the job ran on 20 January of the
    following year (``as_of`` becomes a column).  Late payments meet their
    visits first, so patients are joined only for fined visits.
    """
    if as_of is not None and year is None:
        year = as_of.year - 1
    payments = late_payments(pago_atencion, year)
    visits = distinct_visits(atencion).select("ate_id", "pac_run", "esp_id")
    run_date: Column
    if as_of is not None:
        run_date = F.lit(as_of).cast("date")
    else:
        run_date = F.make_date(F.year("fecha_pago") + 1, F.lit(1), F.lit(20))
    joined = (
        payments.join(visits, on="ate_id", how="inner")
        .join(paciente, on="pac_run", how="inner")
        .join(especialidad.select("esp_id", F.col("nombre").alias("especialidad_atencion")),
              on="esp_id", how="inner")
    )
    return with_fine_columns(joined, run_date)


FINE_COLUMNS = (
    "pac_run", "pac_dv_run", "pac_nombre", "ate_id", "fecha_venc_pago", "fecha_pago",
    "dias_morosidad", "especialidad_atencion", "monto_multa",
)


def fine_output(rows: DataFrame, *extra: str) -> DataFrame:
    """The ``pago_moroso`` columns of fine rows (plus ``extra`` columns)."""
    return rows.select(
        F.col("pac_run").cast("long"),
        F.col("dv_run").alias("pac_dv_run"),
        "pac_nombre",
        F.col("ate_id").cast("long"),
        "fecha_venc_pago", "fecha_pago", "dias_morosidad", "especialidad_atencion",
        "monto_multa", *extra,
    )


def late_payment_fines(paciente: DataFrame, atencion: DataFrame, pago_atencion: DataFrame,
                       especialidad: DataFrame, as_of: _dt.date,
                       numbered: bool = True) -> DataFrame:
    """The ``pago_moroso`` rows: every payment of the prior year made late.

    ``posicion`` numbers the rows by due instant, first surname (binary text
    order) and visit id, without funnelling them through one task.
    """
    rows = fine_output(fine_rows(paciente, atencion, pago_atencion, especialidad, as_of),
                       "apaterno")
    if not numbered:
        return rows.select(*FINE_COLUMNS)
    ided = assign_ordered_ids(rows, ["fecha_venc_pago", "apaterno", "ate_id"], "posicion")
    return ided.select("posicion", *FINE_COLUMNS)


def publish_late_payment_fines(spark: SparkSession, fines: DataFrame, target: str
                               ) -> LoadReport:
    """Replace the ``pago_moroso`` table, only when there is at least one fine."""
    return publish_if_nonempty(spark, fines, target, OUTPUT_SCHEMAS["pago_moroso"])


def fines_audit_report(paciente, atencion, pago_atencion, especialidad, as_of):
    """Per fined visit: age, age factor, daily rate, days late and amount."""
    return fine_rows(paciente, atencion, pago_atencion, especialidad, as_of).select(
        F.col("ate_id").cast("long"), F.col("edad").cast("int"), "factor",
        F.col("tarifa").cast("int"), "dias_morosidad", "monto_multa",
    )


def patient_fine_lists(paciente, atencion, pago_atencion, especialidad, as_of):
    """Each fined patient's amounts in due order (NULL amounts kept) and their count."""
    rows = fine_rows(paciente, atencion, pago_atencion, especialidad, as_of)
    return collect_ordered(rows, "pac_run", ["fecha_venc_pago", "ate_id"], "monto_multa",
                           "multas", "cantidad").select(
        F.col("pac_run").cast("long"), "multas", "cantidad")


def patient_fine_totals(paciente, atencion, pago_atencion, especialidad, as_of):
    """Per fined patient: fines, missing amounts, total and worst lateness."""
    rows = fine_rows(paciente, atencion, pago_atencion, especialidad, as_of)
    return rows.groupBy("pac_run").agg(
        F.count(F.lit(1)).alias("multas"),
        F.count_if(F.col("monto_multa").isNull()).alias("multas_nulas"),
        F.sum("monto_multa").cast(MONEY_TOTAL).alias("monto_total"),
        F.max("dias_morosidad").alias("max_dias"),
    ).select(F.col("pac_run").cast("long"), "multas", "multas_nulas", "monto_total",
             "max_dias")


def top_fined_patients(paciente, atencion, pago_atencion, especialidad, as_of, k: int = 20):
    """The ``k`` patients with the largest fine totals (ties by RUN)."""
    rows = fine_rows(paciente, atencion, pago_atencion, especialidad, as_of)
    totals = rows.groupBy("pac_run").agg(
        F.sum("monto_multa").cast(MONEY_TOTAL).alias("monto_total"),
        F.count(F.lit(1)).alias("multas"),
    ).where(F.col("monto_total").isNotNull())
    ranked = rank_top(totals, [F.col("monto_total").desc(), F.col("pac_run").asc()], k)
    return ranked.select("rango", F.col("pac_run").cast("long"), "monto_total", "multas")


def fines_by_specialty_month(paciente, atencion, pago_atencion, especialidad, as_of):
    """Fines and their total per specialty and payment month."""
    rows = fine_rows(paciente, atencion, pago_atencion, especialidad, as_of)
    return rows.groupBy("esp_id", month_start("fecha_pago").alias("mes")).agg(
        F.first("especialidad_atencion").alias("especialidad"),
        F.count(F.lit(1)).alias("multas"),
        F.sum("monto_multa").cast(MONEY_TOTAL).alias("monto_total"),
    ).select(F.col("esp_id").cast("int"), "mes", "especialidad", "multas", "monto_total")


def fines_by_age_band(paciente, atencion, pago_atencion, especialidad, as_of):
    """Fines per age band, with the total the fines would have had undiscounted."""
    rows = fine_rows(paciente, atencion, pago_atencion, especialidad, as_of)
    # ages above 120 or unknown fall in 'otra'
    banded = rows.withColumn("banda", classify_bands("edad", AGE_BAND_LABELS, default="otra"))
    undiscounted = F.when(F.col("monto_multa").isNotNull(),
                          undiscounted_fine_from_micros("tarifa", "_micros"))
    return banded.groupBy("banda").agg(
        F.count(F.lit(1)).alias("multas"),
        F.sum("monto_multa").cast(MONEY_TOTAL).alias("monto_total"),
        F.sum(undiscounted).cast(MONEY_TOTAL).alias("sin_descuento"),
    )


def late_payment_fines_by_year(paciente, atencion, pago_atencion, especialidad):
    """The fine rule for every payment year, each run as of 20 January after it."""
    rows = fine_rows(paciente, atencion, pago_atencion, especialidad)
    return rows.groupBy(F.year("fecha_pago").cast("int").alias("anio")).agg(
        F.count(F.lit(1)).alias("multas"),
        F.count_if(F.col("monto_multa").isNull()).alias("multas_nulas"),
        F.sum("monto_multa").cast(MONEY_TOTAL).alias("monto_total"),
    )


def null_fine_reasons(paciente, atencion, pago_atencion, especialidad, as_of):
    """Why a fine came out NULL: no daily rate, no birth date, or age above 120."""
    rows = fine_rows(paciente, atencion, pago_atencion, especialidad, as_of).where(
        F.col("monto_multa").isNull())
    reasons = F.array_compact(F.array(
        F.when(F.col("tarifa").isNull(), F.lit("sin_tarifa")),
        F.when(F.col("fecha_nacimiento").isNull(), F.lit("sin_nacimiento")),
        F.when(F.col("edad") > 120, F.lit("edad_fuera_de_rango")),
    ))
    return rows.select(
        F.col("ate_id").cast("long"), F.explode(reasons).alias("motivo"),
        F.col("esp_id").cast("int"), F.col("edad").cast("int"),
    )


# --- queries over a folder of tables -----------------------------------------------


def _inputs(spark: SparkSession, path: str):
    t = tables(spark, path)
    return t.paciente, t.atencion, t.pago_atencion, t.code_table("especialidad")


def late_payment_fines_query(spark: SparkSession, path: str, as_of: _dt.date = PROCESS_DATE):
    return late_payment_fines(*_inputs(spark, path), as_of)


def fines_audit_report_query(spark: SparkSession, path: str, as_of: _dt.date = PROCESS_DATE):
    return fines_audit_report(*_inputs(spark, path), as_of)


def patient_fine_lists_query(spark: SparkSession, path: str, as_of: _dt.date = PROCESS_DATE):
    return patient_fine_lists(*_inputs(spark, path), as_of)


def patient_fine_totals_query(spark: SparkSession, path: str, as_of: _dt.date = PROCESS_DATE):
    return patient_fine_totals(*_inputs(spark, path), as_of)


def top_fined_patients_query(spark: SparkSession, path: str, as_of: _dt.date = PROCESS_DATE):
    return top_fined_patients(*_inputs(spark, path), as_of)


def fines_by_specialty_month_query(spark: SparkSession, path: str,
                                   as_of: _dt.date = PROCESS_DATE):
    return fines_by_specialty_month(*_inputs(spark, path), as_of)


def fines_by_age_band_query(spark: SparkSession, path: str, as_of: _dt.date = PROCESS_DATE):
    return fines_by_age_band(*_inputs(spark, path), as_of)


def late_payment_fines_by_year_query(spark: SparkSession, path: str):
    return late_payment_fines_by_year(*_inputs(spark, path))


def null_fine_reasons_query(spark: SparkSession, path: str, as_of: _dt.date = PROCESS_DATE):
    return null_fine_reasons(*_inputs(spark, path), as_of)
