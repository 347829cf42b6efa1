"""Properties of the jobs on the shipped tables: row counts, untouched rows, and results
that do not depend on how Spark partitions the work."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchrules.plans.bank import deferral
from batchrules.plans.clinic import fines, roster
from batchrules.plans.hr import credentials
from batchrules.sources.tables import tables

AS_OF = dt.date(2026, 1, 20)


def test_credentials_keep_employee_count(spark, sf001):
    t = tables(spark, sf001)
    known = t.empleado.join(t.estado_civil, "id_estado_civil", "left_semi").count()
    assert credentials.employee_credentials_query(spark, sf001).count() == known


def test_deferral_adds_n_rows_per_extended_request_only(spark, sf001):
    t = tables(spark, sf001)
    credits = t.credito_cliente.select("nro_solic_credito").distinct()
    # requests for every fifth credit, n cycling through -1..3 (built for the test)
    requests = credits.where(F.col("nro_solic_credito") % 5 == 0).select(
        "nro_solic_credito",
        ((F.floor(F.col("nro_solic_credito") / 5) % 5) - 1).cast("int").alias("n"))
    result = deferral.defer_installments(t.cuota_credito_cliente, t.credito_cliente, t.cliente,
                                         requests, AS_OF)
    before = t.cuota_credito_cliente.dropDuplicates(["nro_solic_credito", "nro_cuota"])
    added = result.instalments.count() - before.count()
    accepted = result.summary.select("nro_solic_credito", "total_creditos").join(
        requests, "nro_solic_credito")
    want = accepted.where(F.col("total_creditos") >= 1).select(
        F.sum(F.greatest(F.col("n"), F.lit(0)))).first()[0] or 0
    assert want > 0 and added == want
    requested = requests.select("nro_solic_credito")
    untouched_before = before.join(requested, "nro_solic_credito", "left_anti")
    untouched_after = result.instalments.join(requested, "nro_solic_credito", "left_anti")
    assert sorted(untouched_before.collect()) == sorted(untouched_after.collect())


@pytest.mark.parametrize("query", [fines.late_payment_fines_query,
                                   roster.community_service_roster_query],
                         ids=lambda q: q.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf001, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(query(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
