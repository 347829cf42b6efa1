"""Clinic visit and payment reports: SQL checks and error bounds of the estimates."""

from __future__ import annotations

import math

import pytest

from batchrules.plans import sql_text
from batchrules.plans.clinic import payments, visits
from tests.conftest import assert_same_rows, duck

VISIT_NAMES = ["dedupe_visits", "monthly_visit_counts_by_unit", "distinct_patients_per_doctor",
               "specialty_visit_trend", "patient_age_bands", "visit_reference_quarantine"]
PAYMENT_NAMES = ["late_payment_rate_by_specialty", "payment_delay_distribution",
                 "unpaid_visits", "orphan_payments", "patient_payment_behaviour"]


@pytest.mark.parametrize("name", VISIT_NAMES)
def test_visit_reports_match_sql(spark, sf001, name):
    df = getattr(visits, f"{name}_query")(spark, sf001)
    assert_same_rows(df, duck(sf001), sql_text("batchrules.plans.clinic", name))


@pytest.mark.parametrize("name", PAYMENT_NAMES)
def test_payment_reports_match_sql(spark, sf001, name):
    df = getattr(payments, f"{name}_query")(spark, sf001)
    assert_same_rows(df, duck(sf001), sql_text("batchrules.plans.clinic", name))


@pytest.mark.parametrize("name", ["visit_reference_quarantine", "unpaid_visits",
                                  "orphan_payments"])
def test_odd_rows_match_sql(spark, odd, name):
    module = visits if hasattr(visits, f"{name}_query") else payments
    df = getattr(module, f"{name}_query")(spark, odd)
    assert_same_rows(df, duck(odd), sql_text("batchrules.plans.clinic", name))


def test_distinct_patient_estimates_within_error(spark, sf001):
    est = {r["med_run"]: (r["visitas"], r["pacientes_aprox"]) for r in
           visits.approx_distinct_patients_per_doctor_query(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT med_run, count(DISTINCT pac_run) FROM atencion GROUP BY med_run").fetchall())
    visits_exact = dict(duck(sf001).execute(
        "SELECT med_run, count(DISTINCT ate_id) FROM atencion GROUP BY med_run").fetchall())
    assert set(est) == set(exact)
    within = sum(abs(est[k][1] - exact[k]) <= 0.10 * exact[k] for k in exact)
    assert within >= 0.95 * len(exact)
    assert all(est[k][1] >= 1 and est[k][0] == visits_exact[k] for k in exact)


def test_days_late_quantiles_within_rank_error(spark, sf001):
    got = {r["esp_id"]: r for r in payments.approx_days_late_quantiles_query(spark, sf001)
           .collect()}
    rows = duck(sf001).execute("""
        SELECT v.esp_id, (epoch_us(p.fecha_pago) - epoch_us(p.fecha_venc_pago))::DOUBLE
                         / 86400000000 AS d
        FROM (SELECT DISTINCT * FROM pago_atencion) p
        JOIN (SELECT DISTINCT ate_id, esp_id FROM atencion) v USING (ate_id)
        WHERE p.fecha_pago > p.fecha_venc_pago""").fetchall()
    groups: dict = {}
    for esp, d in rows:
        groups.setdefault(esp, []).append(d)
    assert set(got) == set(groups)
    for esp, ds in groups.items():
        ds.sort()
        n = len(ds)
        assert got[esp]["tarde"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[esp][col]
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert ranks, f"{col} of {esp} is not a value of the group"
            assert min(abs(r - target) for r in ranks) <= slack
