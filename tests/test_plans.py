"""Physical plans: no Python evaluation, year bounds pushed into the Parquet scan."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from batchrules.operators import graph, relational
from batchrules.plans.bank import loyalty, mistyped, portfolio
from batchrules.plans.bank.settlement import payments_oldest_first
from batchrules.plans.clinic import fines, patterns, payments, roster, visits
from batchrules.plans.hr import credentials
from batchrules.sources.checks import key_violations
from batchrules.sources.tables import tables
from batchrules.streaming import clinic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    df.createOrReplaceTempView("plan_probe")
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM plan_probe").first()[0]


QUERIES = [
    loyalty.loyalty_points_query, loyalty.loyalty_points_history_query,
    portfolio.credit_portfolio_by_type_query, portfolio.outstanding_balance_per_customer_query,
    portfolio.last_installment_per_credit_query, credentials.employee_credentials_query,
    fines.late_payment_fines_query, fines.patient_fine_lists_query,
    payments.approx_days_late_quantiles_query, payments.patient_payment_behaviour_query,
    roster.community_service_roster_query, roster.roster_peak_by_year_query,
    visits.approx_distinct_patients_per_doctor_query, visits.specialty_visit_trend_query,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("query,column", [
    (loyalty.loyalty_points_query, "fecha_solic_cred"),
    (fines.fines_audit_report_query, "fecha_pago"),
    (roster.doctor_visit_counts_query, "fecha_atencion"),
    (portfolio.top_borrowers_query, "fecha_solic_cred"),
], ids=lambda x: getattr(x, "__name__", x))
def test_year_bounds_reach_the_scan(spark, sf0001, query, column):
    plan = _plan(query(spark, sf0001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any(f"GreaterThanOrEqual({column},2025-01-01" in line
               and f"LessThan({column},2026-01-01" in line for line in pushed), pushed


def test_key_check_combines_rows_before_moving_them(spark, sf0001):
    plan = _plan(key_violations(tables(spark, sf0001)["atencion"], "atencion", ["ate_id"])).splitlines()
    below = [after for line, after in zip(plan, plan[1:]) if "- Exchange (" in line]
    assert below and all("HashAggregate" in line for line in below), below


def test_fine_columns_are_pruned(spark, sf0001):
    plan = _plan(fines.fines_audit_report_query(spark, sf0001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    visit_scan = [s for s in schemas if "ate_id" in s and "med_run" not in s and "esp_id" in s]
    assert visit_scan, schemas
    assert not any("fecha_atencion" in s for s in schemas)


@pytest.mark.parametrize("query,filters", [
    (payments.unpaid_visits_query, ["LessThanOrEqual(fecha_atencion,2026-01-20)"]),
    (portfolio.overdue_installments_query, ["LessThan(fecha_venc_cuota,2026-01-20)", "IsNull(fecha_pago_cuota)"]),
    (portfolio.outstanding_balance_per_customer_query, ["IsNull(fecha_pago_cuota)"]),
    (payments.approx_days_late_quantiles_query, ["IsNotNull(fecha_pago)"]),
], ids=lambda x: getattr(x, "__name__", None))
def test_rows_are_filtered_before_they_are_deduplicated(spark, sf0001, query, filters):
    pushed = [line for line in _plan(query(spark, sf0001)).splitlines() if line.startswith("PushedFilters")]
    assert any(all(f in line for f in filters) for line in pushed), pushed


def test_arriving_payments_do_not_move_the_stored_visits(spark, odd):
    t = tables(spark, odd)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        visits = clinic.stored_visits(fines.visit_details(t.paciente, t.atencion, t.especialidad))
        plan = _plan(clinic.fine_stream(t.pago_atencion, visits, dt.date(2026, 1, 20)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    moved = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert len(moved) == 1, plan


@pytest.mark.parametrize("query", [portfolio.last_installment_per_credit_query], ids=lambda q: q.__name__)
def test_one_shuffle_is_enough(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert len([line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]) == 1, plan
    assert "SortAggregate" not in plan


def test_larger_tables_are_dealt_into_more_parts(spark, sf0001, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    t = tables(spark, sf0001)
    bills = t.atencion.count() + t.pago_atencion.count()
    assert f"hashpartitioning(ate_id, {-(-bills // 100)})" in _parts(patterns.bill_payment_curve(t.atencion, t.pago_atencion, dt.date(2026, 1, 20)))
    settled = payments_oldest_first(t.cuota_credito_cliente, t.credito_cliente, dt.date(2026, 1, 20))
    assert f"hashpartitioning(__range, nro_cliente, {-(-2 * t.cuota_credito_cliente.count() // 100)})" in _parts(settled)
    assert relational.tasks_for(10_000, spark) == 100
    people = t.cliente.select(F.col("nro_cliente").alias("entrada"), "numrun", "pnombre", "appaterno")
    seen = []
    monkeypatch.setattr(mistyped, "connected_components", lambda links: seen.append(links) or graph.connected_components(links))
    mistyped.mistyped_customers(people)
    assert f"hashpartitioning(_first, _key, {-(-10 * people.count() // 100)})" in _parts(seen[0])


def _parts(df) -> str:
    """The plan without the numbers of its columns."""
    return re.sub(r"#\d+L?", "", _plan(df))
