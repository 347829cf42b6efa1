"""Which debts a borrower's money settles when the oldest are paid first.

Every payment covers a stretch of the running total of a borrower's payments,
every instalment one of the running total of their debts.  Laid over each other,
the two rows of stretches fall into parts, each paid by one payment and owed for
one instalment.  A part begins where a payment or a debt begins, so there are no
more parts than payments and debts together, and no payment is paired with every
debt.  All totals are taken with ``running_aggregates``, so a borrower with very
many instalments is spread over several tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.operators.relational import running_aggregates, tasks_for
from batchrules.plans import PROCESS_DATE
from batchrules.plans.bank.loyalty import distinct_credits
from batchrules.plans.bank.portfolio import distinct_installments
from batchrules.sources.tables import tables

AMOUNT = "decimal(20,0)"


def payments_oldest_first(cuotas: DataFrame, credito_cliente: DataFrame, as_of: _dt.date) -> DataFrame:
    """One row per part of a payment and the instalment it settles, in order of settling.

    Payments up to ``as_of`` are taken by date, debts by due date, both then by
    credit and instalment.  NULL and negative amounts count as 0.  What a payment
    leaves over after all debts has a NULL instalment.  Instalments whose credit
    is unknown are left out.
    """
    # Every instalment is a debt and perhaps a payment.
    tasks = tasks_for(2 * cuotas.count(), cuotas.sparkSession)
    owners = distinct_credits(credito_cliente.repartition(tasks, "nro_solic_credito")).select("nro_solic_credito", "nro_cliente")

    def entry(kind: str, day: str, amount: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(day).alias("fecha"), F.col(amount).cast(AMOUNT).alias("monto"))

    entries = distinct_installments(cuotas.repartition(tasks, "nro_solic_credito")).join(owners, on="nro_solic_credito") \
        .select("nro_cliente", "nro_solic_credito", "nro_cuota", F.inline(F.array(
            entry("pago", "fecha_pago_cuota", "monto_pagado"), entry("deuda", "fecha_venc_cuota", "valor_cuota")))) \
        .where((F.col("monto") > 0) & ((F.col("kind") == "deuda") | (F.col("fecha") <= F.lit(as_of))))
    stretches = running_aggregates(entries, ["nro_cliente", "kind"], ["fecha", "nro_solic_credito", "nro_cuota"], tasks,
                                   hasta=(F.sum, F.col("monto"))) \
        .withColumn("hasta", F.col("hasta").cast(AMOUNT)).withColumn("desde", (F.col("hasta") - F.col("monto")).cast(AMOUNT))

    def stretch(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.struct("desde", "hasta", "fecha", "nro_solic_credito", "nro_cuota"))

    # The end of the last debt is a border, too: from there on payments are left over.
    borders = F.when(F.col("kind") == "pago", F.array("desde")).otherwise(F.array("desde", "hasta"))
    parts = stretches.select("nro_cliente", F.explode(borders).alias("at"), "desde", stretch("pago").alias("pago"),
                             stretch("deuda").alias("deuda")) \
        .repartition(tasks, "nro_cliente", "at").groupBy("nro_cliente", "at").agg(*[
            F.max(F.when(F.col("at") == F.col("desde"), F.col(c))).alias(c) for c in ("pago", "deuda")])
    settled = running_aggregates(
        parts.withColumnsRenamed({"pago": "_pago", "deuda": "_deuda"}), "nro_cliente", ["at"], tasks, posicion=(F.sum, F.lit(1)),
        pago=(F.max, F.col("_pago")), deuda=(F.max, F.col("_deuda")))
    owed = F.col("deuda.hasta") > F.col("at")
    until = F.when(owed, F.least("pago.hasta", "deuda.hasta")).otherwise(F.col("pago.hasta"))
    return settled.where(F.col("pago.hasta") > F.col("at")).select(
        F.col("nro_cliente").cast("long"), F.col("posicion").cast("long"), F.col("pago.fecha").alias("fecha_pago"),
        F.col("pago.nro_solic_credito").cast("long").alias("pago_solic_credito"),
        F.col("pago.nro_cuota").cast("int").alias("pago_nro_cuota"),
        F.when(owed, F.col("deuda.nro_solic_credito")).cast("long").alias("nro_solic_credito"),
        F.when(owed, F.col("deuda.nro_cuota")).cast("int").alias("nro_cuota"),
        (until - F.col("at")).cast(AMOUNT).alias("monto"))


def payments_oldest_first_query(spark: SparkSession, path: str, as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return payments_oldest_first(t.cuota_credito_cliente, t.credito_cliente, as_of)
