"""Credit portfolio and instalment reports of the bank.

Every report deduplicates repeated loads on the table key and aggregates
before joining: instalments are reduced to one row per credit, credits to one
row per customer (and period), and only then joined to the customer and type
tables.  A borrower holding a large share of the credits therefore reaches
the join as a single row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchrules.functions.columns import in_year, month_start
from batchrules.operators.relational import rank_top, running_aggregates, shared_values, tasks_for
from batchrules.plans import PROCESS_DATE
from batchrules.plans.bank.loyalty import TOTAL_TYPE, distinct_credits
from batchrules.sources.sinks import full_refresh
from batchrules.sources.tables import tables

# Relative standard error asked of the distinct-borrower estimate (the allowed
# error is 5% with 95% of months within 10%; 3% meets that with margin).
DISTINCT_ESTIMATE_RSD = 0.03


def distinct_installments(cuotas: DataFrame) -> DataFrame:
    """Instalments with repeated loads removed (copies share the key)."""
    return cuotas.dropDuplicates(["nro_solic_credito", "nro_cuota"])


def customer_credit_totals_by_year(credito_cliente: DataFrame) -> DataFrame:
    """Credits, summed amount and missing amounts per borrower and request year."""
    credits = distinct_credits(credito_cliente)
    return credits.groupBy(
        F.col("nro_cliente"), F.year("fecha_solic_cred").cast("int").alias("anio")
    ).agg(
        F.count(F.lit(1)).alias("creditos"),
        F.sum("monto_solicitado").cast(TOTAL_TYPE).alias("monto_total"),
        F.count_if(F.col("monto_solicitado").isNull()).alias("montos_nulos"),
    ).select(F.col("nro_cliente").cast("long"), "anio", "creditos", "monto_total",
             "montos_nulos")


def credit_portfolio_by_type(credito_cliente: DataFrame, cliente: DataFrame,
                             tipo_cliente: DataFrame) -> DataFrame:
    """Borrowers, credits and amounts per customer type, credit code and year.

    Credits are first reduced to one row per (customer, code, year); each
    such row is one borrower of its group after the type lookup.
    """
    per_customer = distinct_credits(credito_cliente).groupBy(
        "nro_cliente", "cod_credito", F.year("fecha_solic_cred").cast("int").alias("anio")
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("monto_solicitado").alias("_sum"))
    typed = (
        per_customer.join(cliente.select("nro_cliente", "cod_tipo_cliente"), on="nro_cliente",
                          how="left")
        .join(tipo_cliente, on="cod_tipo_cliente", how="left")
    )
    return typed.groupBy(
        F.col("nombre_tipo_cliente").alias("tipo_cliente"), "cod_credito", "anio"
    ).agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("_n").cast("long").alias("creditos"),
        F.sum("_sum").cast(TOTAL_TYPE).alias("monto_total"),
    ).select("tipo_cliente", F.col("cod_credito").cast("int"), "anio", "clientes", "creditos",
             "monto_total")


def top_borrowers(credito_cliente: DataFrame, as_of: _dt.date, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest prior-year credit totals."""
    year_credits = distinct_credits(
        credito_cliente.where(in_year("fecha_solic_cred", as_of.year - 1)))
    totals = year_credits.groupBy("nro_cliente").agg(
        F.sum("monto_solicitado").cast(TOTAL_TYPE).alias("monto_total"),
        F.count(F.lit(1)).alias("creditos"),
    ).where(F.col("monto_total").isNotNull())
    ranked = rank_top(totals, [F.col("monto_total").desc(), F.col("nro_cliente").asc()], k)
    return ranked.select("rango", F.col("nro_cliente").cast("long"), "monto_total", "creditos")


def credit_schedule_reconciliation(credito_cliente: DataFrame, cuotas: DataFrame
                                   ) -> DataFrame:
    """Each credit's schedule: instalment count, last number, gaps and totals."""
    per_credit = distinct_installments(cuotas).groupBy("nro_solic_credito").agg(
        F.count(F.lit(1)).alias("cuotas"),
        F.max("nro_cuota").alias("ultima_cuota"),
        F.sum("valor_cuota").cast(TOTAL_TYPE).alias("valor_total"),
        F.sum("monto_pagado").cast(TOTAL_TYPE).alias("pagado_total"),
    )
    joined = distinct_credits(credito_cliente).select(
        "nro_solic_credito", "monto_solicitado").join(per_credit, on="nro_solic_credito",
                                                      how="left")
    return joined.select(
        F.col("nro_solic_credito").cast("long"), "monto_solicitado",
        F.coalesce(F.col("cuotas"), F.lit(0)).cast("long").alias("cuotas"),
        F.col("ultima_cuota").cast("int"),
        (F.col("ultima_cuota") != F.col("cuotas")).alias("con_huecos"),
        "valor_total", "pagado_total",
    )


def orphan_credits(credito_cliente: DataFrame, cliente: DataFrame) -> DataFrame:
    """Distinct credits whose owner is missing from the customer table."""
    return distinct_credits(credito_cliente).join(
        cliente.select("nro_cliente"), on="nro_cliente", how="left_anti"
    ).select("nro_solic_credito", "nro_cliente", "cod_credito", "fecha_solic_cred",
             "monto_solicitado")


def write_credit_quarantine(credito_cliente: DataFrame, cliente: DataFrame,
                            quarantine_target: str, clean_target: str) -> None:
    """Write orphan credits apart from the credits whose owner exists."""
    full_refresh(orphan_credits(credito_cliente, cliente), quarantine_target)
    full_refresh(distinct_credits(credito_cliente).join(
        cliente.select("nro_cliente"), on="nro_cliente", how="left_semi"), clean_target)


def customer_run_duplicates(cliente: DataFrame) -> DataFrame:
    """National ids registered to more than one customer number."""
    shared = shared_values(cliente, "numrun", "nro_cliente", "clientes", "nros_cliente")
    return shared.select(F.col("numrun").cast("long"), F.col("clientes").cast("long"),
                         "nros_cliente")


def outstanding_balance_per_customer(cliente: DataFrame, credito_cliente: DataFrame,
                                     cuotas: DataFrame, as_of: _dt.date) -> DataFrame:
    """Unpaid instalment value per customer, overdue and not yet due at ``as_of``."""
    due_before = F.col("fecha_venc_cuota") < F.lit(as_of)
    per_credit = (
        distinct_installments(cuotas.where(F.col("fecha_pago_cuota").isNull()))
        .groupBy("nro_solic_credito").agg(
            F.sum(F.when(due_before, F.col("valor_cuota"))).alias("_vencido"),
            F.sum(F.when(~due_before, F.col("valor_cuota"))).alias("_por_vencer"),
            F.count(F.lit(1)).alias("_impagas"),
        )
    )
    per_customer = (
        per_credit.join(distinct_credits(credito_cliente).select(
            "nro_solic_credito", "nro_cliente"), on="nro_solic_credito", how="inner")
        .groupBy("nro_cliente").agg(
            F.sum("_vencido").alias("_vencido"),
            F.sum("_por_vencer").alias("_por_vencer"),
            F.sum("_impagas").alias("_impagas"),
        )
    )
    zero = F.lit(0).cast(TOTAL_TYPE)
    return cliente.select("nro_cliente").join(per_customer, on="nro_cliente", how="left").select(
        F.col("nro_cliente").cast("long"),
        F.coalesce(F.col("_vencido").cast(TOTAL_TYPE), zero).alias("vencido"),
        F.coalesce(F.col("_por_vencer").cast(TOTAL_TYPE), zero).alias("por_vencer"),
        F.coalesce(F.col("_impagas"), F.lit(0)).cast("long").alias("cuotas_impagas"),
    )


def approx_distinct_borrowers_by_month(credito_cliente: DataFrame,
                                       rsd: float = DISTINCT_ESTIMATE_RSD) -> DataFrame:
    """Exact credits and a HyperLogLog estimate of distinct borrowers per month."""
    return distinct_credits(credito_cliente).groupBy(
        month_start("fecha_solic_cred").alias("mes")
    ).agg(
        F.count(F.lit(1)).alias("creditos"),
        F.greatest(F.approx_count_distinct("nro_cliente", rsd), F.lit(1)).cast("long")
        .alias("clientes_aprox"),
    )


def last_installment_per_credit(cuotas: DataFrame) -> DataFrame:
    """Each credit's highest-numbered instalment and its number of instalments.

    Partitioned by credit first, which both aggregates then reuse.
    """
    rest = [c for c in cuotas.columns if c not in ("nro_solic_credito", "nro_cuota")]
    return distinct_installments(cuotas.repartition("nro_solic_credito")) \
        .groupBy("nro_solic_credito").agg(
            F.max("nro_cuota").alias("nro_cuota"),
            *[F.max_by(c, "nro_cuota").alias(c) for c in rest],
            F.count(F.lit(1)).alias("cuotas"))


def prior_year_credit_counts(cliente: DataFrame, credito_cliente: DataFrame,
                             as_of: _dt.date) -> DataFrame:
    """Distinct prior-year credits of every customer, 0 for customers without any."""
    counts = distinct_credits(
        credito_cliente.where(in_year("fecha_solic_cred", as_of.year - 1))
    ).groupBy("nro_cliente").agg(F.count(F.lit(1)).alias("creditos"))
    return cliente.select("nro_cliente").join(counts, on="nro_cliente", how="left").select(
        F.col("nro_cliente").cast("long"),
        F.coalesce(F.col("creditos"), F.lit(0)).cast("long").alias("creditos"))


def overdue_installments(cuotas: DataFrame, credito_cliente: DataFrame, as_of: _dt.date
                         ) -> DataFrame:
    """Unpaid instalments past due at ``as_of``, with days overdue and owner."""
    overdue = distinct_installments(cuotas.where(
        (F.col("fecha_venc_cuota") < F.lit(as_of)) & F.col("fecha_pago_cuota").isNull()))
    owners = distinct_credits(credito_cliente).select("nro_solic_credito", "nro_cliente")
    return overdue.join(owners, on="nro_solic_credito", how="left").select(
        F.col("nro_solic_credito").cast("long"), F.col("nro_cuota").cast("int"),
        F.col("nro_cliente").cast("long"), "fecha_venc_cuota", "valor_cuota",
        F.datediff(F.lit(as_of), F.col("fecha_venc_cuota")).cast("int").alias("dias_atraso"),
    )


def installment_collection_by_month(cuotas: DataFrame) -> DataFrame:
    """Instalments due per month: value, paid, collected and paid late."""
    paid = F.col("fecha_pago_cuota").isNotNull()
    return distinct_installments(cuotas).groupBy(
        month_start("fecha_venc_cuota").alias("mes")
    ).agg(
        F.count(F.lit(1)).alias("cuotas"),
        F.sum("valor_cuota").cast(TOTAL_TYPE).alias("valor_total"),
        F.count_if(paid).alias("pagadas"),
        F.sum("monto_pagado").cast(TOTAL_TYPE).alias("monto_pagado_total"),
        F.count_if(paid & (F.col("fecha_pago_cuota") > F.col("fecha_venc_cuota")))
        .alias("pagadas_tarde"),
    )


def customer_account_statement(cuotas: DataFrame, credito_cliente: DataFrame, as_of: _dt.date
                               ) -> DataFrame:
    """Every borrower's charges and payments up to ``as_of``, with the running balance.

    An instalment is charged (``'cargo'``) on its due date and paid
    (``'abono'``) on its payment date; a NULL amount counts as 0 in ``saldo``.
    """
    # Every instalment is a charge and perhaps a payment.
    tasks = tasks_for(2 * cuotas.count(), cuotas.sparkSession)
    owners = distinct_credits(credito_cliente.repartition(tasks, "nro_solic_credito")).select("nro_solic_credito", "nro_cliente")

    def movement(kind: str, order: int, day: str, amount: str) -> Column:
        return F.struct(F.col(day).alias("fecha"), F.lit(order).alias("_order"),
                        F.lit(kind).alias("movimiento"), F.col(amount).alias("monto"))

    moves = distinct_installments(cuotas.repartition(tasks, "nro_solic_credito")).join(owners, on="nro_solic_credito") \
        .select("nro_cliente", "nro_solic_credito", "nro_cuota", F.inline(F.array(
            movement("cargo", 0, "fecha_venc_cuota", "valor_cuota"),
            movement("abono", 1, "fecha_pago_cuota", "monto_pagado")))) \
        .where(F.col("fecha") <= F.lit(as_of))
    signed = F.coalesce(F.when(F.col("_order") == 0, F.col("monto")).otherwise(-F.col("monto")), F.lit(0))
    in_order = running_aggregates(
        moves, "nro_cliente", ["fecha", "_order", "nro_solic_credito", "nro_cuota"], tasks,
        posicion=(F.sum, F.lit(1)), saldo=(F.sum, signed))
    return in_order.select(
        F.col("nro_cliente").cast("long"), F.col("posicion").cast("long"), "fecha", "movimiento",
        F.col("nro_solic_credito").cast("long"), F.col("nro_cuota").cast("int"), "monto",
        F.col("saldo").cast("decimal(20,0)"))


def portfolio_at_risk_by_month_end(cuotas: DataFrame, credito_cliente: DataFrame,
                                   as_of: _dt.date) -> DataFrame:
    """Open credits, their balance and the balance in arrears at every past month-end.

    Between two payments a credit's open instalments stay the same, so each
    credit is a few periods of constant balance.  A period adds its balance at
    the first month-end it covers and takes it off at the first one after it;
    running totals over these changes give every month-end, without pairing
    credits with months.
    """
    credits = distinct_credits(credito_cliente).select("nro_solic_credito", "fecha_solic_cred")
    by_payment = distinct_installments(cuotas.repartition("nro_solic_credito")) \
        .groupBy("nro_solic_credito", F.col("fecha_pago_cuota").alias("_until")).agg(
            F.coalesce(F.sum("valor_cuota"), F.lit(0)).alias("_valor"),
            F.min("fecha_venc_cuota").alias("_venc"))
    # Instalments paid later (or never) come first: they are open until "_until".
    later = Window.partitionBy("nro_solic_credito").orderBy(F.desc_nulls_first("_until"))
    periods = by_payment.select(
        "nro_solic_credito", "_until", F.lead("_until").over(later).alias("_since"),
        F.sum("_valor").over(later).alias("_saldo"), F.min("_venc").over(later).alias("_venc"),
    ).join(credits, on="nro_solic_credito").withColumn(
        "_since", F.greatest("_since", "fecha_solic_cred"))

    def changes(overdue_days: int | None) -> list[Column]:
        """When a period enters and leaves the balance overdue by more than so many days."""
        since = F.col("_since") if overdue_days is None else F.greatest(
            "_since", F.date_add("_venc", overdue_days + 1))
        some = F.col("_until").isNull() | (since < F.col("_until"))
        measure = F.lit(overdue_days or 0).alias("_measure")
        return [F.when(some & day.isNotNull(), F.struct(
            F.last_day(day).alias("corte"), measure, F.lit(sign).alias("_creditos"),
            (F.col("_saldo") * sign).cast("decimal(30,0)").alias("_saldo")))
            for day, sign in ((since, 1), (F.col("_until"), -1))]

    moves = periods.select(F.inline(F.array_compact(F.array(
        *changes(None), *changes(30), *changes(90)))))

    def total(value: str, measure: int) -> Column:
        return F.sum(F.when(F.col("_measure") == measure, F.col(value)))

    by_month = moves.groupBy("corte").agg(
        total("_creditos", 0).alias("creditos"), total("_saldo", 0).alias("saldo"),
        total("_saldo", 30).alias("saldo_mora_30"), total("_saldo", 90).alias("saldo_mora_90"))
    first = F.trunc(F.min("fecha_solic_cred"), "month")
    last = F.lit(as_of.replace(day=1) - _dt.timedelta(days=1))
    months = credits.agg(F.when(first <= last, F.sequence(
        first, last, F.expr("interval 1 month"))).alias("_months")) \
        .select(F.explode("_months").alias("_month")).select(F.last_day("_month").alias("corte"))
    # One row per month from here on.
    so_far = Window.orderBy("corte").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(by_month, on="corte", how="left").select("corte", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(t).alias(c)
        for c, t in (("creditos", "long"), ("saldo", TOTAL_TYPE), ("saldo_mora_30", TOTAL_TYPE),
                     ("saldo_mora_90", TOTAL_TYPE))])


# --- queries over a folder of tables ----------------------------------------------


def customer_account_statement_query(spark: SparkSession, path: str,
                                     as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return customer_account_statement(t.cuota_credito_cliente, t.credito_cliente, as_of)


def customer_credit_totals_by_year_query(spark: SparkSession, path: str) -> DataFrame:
    return customer_credit_totals_by_year(tables(spark, path).credito_cliente)


def credit_portfolio_by_type_query(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return credit_portfolio_by_type(t.credito_cliente, t.cliente, t.code_table("tipo_cliente"))


def top_borrowers_query(spark: SparkSession, path: str,
                        as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    return top_borrowers(tables(spark, path).credito_cliente, as_of)


def credit_schedule_reconciliation_query(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return credit_schedule_reconciliation(t.credito_cliente, t.cuota_credito_cliente)


def orphan_credits_query(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return orphan_credits(t.credito_cliente, t.cliente)


def customer_run_duplicates_query(spark: SparkSession, path: str) -> DataFrame:
    return customer_run_duplicates(tables(spark, path).cliente)


def outstanding_balance_per_customer_query(spark: SparkSession, path: str,
                                           as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return outstanding_balance_per_customer(t.cliente, t.credito_cliente,
                                            t.cuota_credito_cliente, as_of)


def approx_distinct_borrowers_by_month_query(spark: SparkSession, path: str) -> DataFrame:
    return approx_distinct_borrowers_by_month(tables(spark, path).credito_cliente)


def last_installment_per_credit_query(spark: SparkSession, path: str) -> DataFrame:
    return last_installment_per_credit(tables(spark, path).cuota_credito_cliente)


def prior_year_credit_counts_query(spark: SparkSession, path: str,
                                   as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return prior_year_credit_counts(t.cliente, t.credito_cliente, as_of)


def overdue_installments_query(spark: SparkSession, path: str,
                               as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return overdue_installments(t.cuota_credito_cliente, t.credito_cliente, as_of)


def installment_collection_by_month_query(spark: SparkSession, path: str) -> DataFrame:
    return installment_collection_by_month(tables(spark, path).cuota_credito_cliente)


def portfolio_at_risk_by_month_end_query(spark: SparkSession, path: str,
                                         as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return portfolio_at_risk_by_month_end(t.cuota_credito_cliente, t.credito_cliente, as_of)
