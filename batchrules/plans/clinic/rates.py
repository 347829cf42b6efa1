"""Late-payment fines at daily rates that change over time.

A rate table holds periods per specialty: ``esp_id``, ``desde``, ``hasta`` (last
day, NULL if open) and ``tarifa``.  Periods may overlap; on a day with several,
the one that began last counts.  They are resolved into one rate per specialty
and day, so fines find theirs with an equality join on the day of payment,
whatever the overlaps.  That table grows with the specialties and the days of
one year, not with the fines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchrules.functions.rules import fine_amount_from_micros
from batchrules.plans.clinic.fines import fine_rows


def daily_rates(rates: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """``esp_id``, ``dia``, ``vigente_desde`` and ``tarifa`` of every day from ``first`` to ``last`` with a rate.

    Of several periods that began on one day, the highest rate counts.
    """
    begin = F.greatest("desde", F.lit(first))
    end = F.least(F.coalesce("hasta", F.lit(last)), F.lit(last))
    return rates.where(begin <= end) \
        .select("esp_id", F.explode(F.sequence(begin, end)).alias("dia"), F.struct("desde", "tarifa").alias("rate")) \
        .groupBy("esp_id", "dia").agg(F.max("rate").alias("rate")) \
        .select("esp_id", "dia", F.col("rate.desde").alias("vigente_desde"), F.col("rate.tarifa").alias("tarifa"))


def overlapping_rate_periods(rates: DataFrame) -> DataFrame:
    """Periods that begin before an earlier one of their specialty has ended.

    ``dias_solapados`` are the days of the period on which an earlier one was
    still running.  Repeated periods are reported as overlaps.
    """
    forever = F.lit(_dt.date(9999, 12, 31))
    earlier = Window.partitionBy("esp_id").orderBy("desde", "hasta", "tarifa").rowsBetween(Window.unboundedPreceding, -1)
    until = F.coalesce("hasta", forever)
    return rates.withColumn("_until", F.max(until).over(earlier)).where(F.col("_until") >= F.col("desde")).select(
        "esp_id", "desde", "hasta", "tarifa", (F.datediff(F.least("_until", until), "desde") + 1).alias("dias_solapados"))


def late_payment_fines_dated_rates(paciente: DataFrame, atencion: DataFrame, pago_atencion: DataFrame,
                                   especialidad: DataFrame, rates: DataFrame, as_of: _dt.date) -> DataFrame:
    """The prior year's fines at the rate in force on the day of payment.

    Fines without a rate that day are left out.
    """
    year = as_of.year - 1
    fines = fine_rows(paciente, atencion, pago_atencion, especialidad, as_of).drop("tarifa") \
        .withColumn("dia", F.col("fecha_pago").cast("date"))
    days = daily_rates(rates, _dt.date(year, 1, 1), _dt.date(year, 12, 31))
    return fines.join(days, on=["esp_id", "dia"]).select(
        F.col("ate_id").cast("long"), F.col("esp_id").cast("int"), "fecha_pago", "vigente_desde",
        F.col("tarifa").cast("int"), fine_amount_from_micros("tarifa", "_micros", "factor").alias("monto_multa"))
