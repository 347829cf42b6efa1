"""Reports over a few invented rows, with the expected rows written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from batchrules.plans.bank import portfolio
from batchrules.plans.clinic import fines, payments, visits
from batchrules.sources.checks import input_key_violations
from batchrules.sources.schemas import INPUT_SCHEMAS

AS_OF = dt.date(2026, 1, 20)
D, T = dt.date, dt.datetime


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), INPUT_SCHEMAS[name])


def found(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_input_key_violations(spark):
    tables = {
        "unidad": table(spark, "unidad", (1, "a"), (1, "a"), (2, "b"), (2, "c"), (2, "c"), (None, "d"), (3, "e")),
        "cuota_credito_cliente": table(
            spark, "cuota_credito_cliente", (5, None, None, None, None, None), (5, 1, None, None, None, None),
            (5, 2, D(2025, 1, 1), None, None, None), (5, 2, None, None, None, None)),
    }
    assert found(input_key_violations(tables)) == {
        ("unidad", "1", 2, 1), ("unidad", "2", 3, 2), ("unidad", "", 1, 1),
        ("cuota_credito_cliente", "5|", 1, 1), ("cuota_credito_cliente", "5|2", 2, 2)}


def test_outstanding_balance_per_customer(spark):
    people = table(spark, "cliente", *[(n, n, "1", "A", None, "B", None, 1) for n in (1, 2, 3)])
    credits = table(spark, "credito_cliente", (10, 1, 1, D(2025, 1, 1), None), (10, 1, 1, D(2025, 1, 1), None),
                    (20, 2, 1, D(2025, 1, 1), None))
    instalments = table(
        spark, "cuota_credito_cliente",
        (10, 1, D(2026, 1, 19), Decimal(100), None, None), (10, 1, D(2026, 1, 19), Decimal(100), None, None),
        (10, 2, D(2026, 1, 20), Decimal(30), None, None),           # due today is not overdue
        (10, 3, D(2026, 3, 1), None, None, None),                   # counted, without a value
        (10, 4, D(2025, 1, 1), Decimal(7), D(2026, 5, 1), None),    # paid
        (20, 1, D(2025, 1, 1), Decimal(7), D(2025, 1, 1), Decimal(7)))
    assert found(portfolio.outstanding_balance_per_customer(people, credits, instalments, AS_OF)) == {
        (1, Decimal(100), Decimal(30), 3), (2, Decimal(0), Decimal(0), 0), (3, Decimal(0), Decimal(0), 0)}


def test_credit_portfolio_by_type(spark):
    people = table(spark, "cliente", (1, 1, "1", "A", None, "B", None, 1), (2, 2, "1", "A", None, "B", None, 9))
    types = table(spark, "tipo_cliente", (1, "Pensionados"))
    credits = table(
        spark, "credito_cliente", (1, 1, 2, D(2024, 12, 31), Decimal(5)), (2, 1, 2, D(2025, 1, 1), Decimal(6)),
        (3, 1, 2, D(2025, 12, 31), None), (3, 1, 2, D(2025, 12, 31), None),
        (4, 2, 2, D(2025, 2, 1), None),      # an unknown type
        (5, 77, 2, D(2025, 2, 1), None))     # an unknown customer
    assert found(portfolio.credit_portfolio_by_type(credits, people, types)) == {
        ("Pensionados", 2, 2024, 1, 1, Decimal(5)), ("Pensionados", 2, 2025, 1, 2, Decimal(6)),
        (None, 2, 2025, 2, 2, None)}


def test_unpaid_visits(spark):
    seen = table(spark, "atencion", *[(n, 1, 2, None, D(2026, 1, 20)) for n in (1, 2, 3, 4, 4)],
                 (5, 1, 2, None, D(2026, 1, 21)))
    due = T(2026, 1, 25)
    paid = table(spark, "pago_atencion", (1, due, T(2026, 1, 20, 23, 59)), (2, due, T(2026, 1, 21)), (3, due, None))
    assert found(payments.unpaid_visits(seen, paid, AS_OF)) == {
        (2, 1, 2, D(2026, 1, 20), due, "impago"), (3, 1, 2, D(2026, 1, 20), due, "impago"),
        (4, 1, 2, D(2026, 1, 20), None, "sin_registro")}


def test_payment_delay_distribution(spark):
    due, day, second = T(2025, 1, 1), dt.timedelta(days=1), dt.timedelta(seconds=1)
    delays = [-second, 0 * day, second, day, day + second, 7 * day, 7 * day + second, 30 * day, 365 * day,
              365 * day + second]
    paid = table(spark, "pago_atencion", *[(n, due, due + d) for n, d in enumerate(delays)],
                 (50, due, None), (50, due, None), (51, T(2024, 12, 31), None))
    assert found(payments.payment_delay_distribution(paid)) == {
        (2025, "antes", 1), (2025, "al_vencer", 1), (2025, "0-1", 2), (2025, "1-7", 2), (2025, "7-30", 2),
        (2025, "30-365", 1), (2025, "365+", 1), (2025, "impago", 1), (2024, "impago", 1)}


def test_specialty_visit_trend(spark):
    days = [(1, 100, D(2024, 3, 31)), (2, 100, D(2024, 3, 1)), (3, 100, D(2025, 3, 15)), (3, 100, D(2025, 3, 15)),
            (4, None, D(2024, 3, 1)), (5, None, D(2025, 3, 1)), (6, 999, D(2025, 3, 1))]
    seen = table(spark, "atencion", *[(n, 1, 1, specialty, day) for n, specialty, day in days])
    names = table(spark, "especialidad", (100, "Cirugía"))
    old, new = D(2024, 3, 1), D(2025, 3, 1)
    assert found(visits.specialty_visit_trend(seen, names)) == {
        (100, old, "Cirugía", 2, 0, None), (100, new, "Cirugía", 1, 2, -0.5),
        (None, old, None, 1, 0, None), (None, new, None, 1, 1, 0.0), (999, new, None, 1, 0, None)}


def test_monthly_visit_counts_by_unit(spark):
    doctors = table(spark, "medico", (1, "1", "A", None, "B", "C", 100), (2, "1", "A", None, "B", "C", None))
    seen = table(spark, "atencion", (1, 7, 1, None, D(2025, 1, 1)), (1, 7, 1, None, D(2025, 1, 1)),
                 (2, 7, 1, None, D(2025, 1, 31)), (3, 8, 1, None, D(2025, 2, 1)),
                 (4, 7, 2, None, D(2025, 1, 1)), (5, 9, 3, None, D(2025, 1, 2)))
    assert found(visits.monthly_visit_counts_by_unit(seen, doctors)) == {
        (100, D(2025, 1, 1), 2, 1), (100, D(2025, 2, 1), 1, 1), (None, D(2025, 1, 1), 2, 2)}


def test_fines_by_age_band(spark):
    # 64 on the processing date, a day before 65; and an unknown birth date.
    people = table(spark, "paciente", (1, "1", "A", None, "B", None, D(1961, 1, 21)), (2, "1", "A", None, "B", None, None))
    seen = table(spark, "atencion", (1, 1, 1, 100, D(2025, 1, 1)), (2, 1, 1, 200, D(2025, 1, 1)),
                 (3, 2, 1, 100, D(2025, 1, 1)), (4, 1, 1, 100, D(2025, 1, 1)))
    due = T(2025, 2, 1)
    paid = table(spark, "pago_atencion", (1, due, T(2025, 2, 3)), (1, due, T(2025, 2, 3)), (2, due, T(2025, 2, 1, 12)),
                 (3, due, T(2025, 2, 2)), (4, due, due))
    names = table(spark, "especialidad", (100, "Cirugía"), (200, "Pediatría"))
    # Two days at 1200 and half a day at 1300; no discount below 65.
    assert found(fines.fines_by_age_band(people, seen, paid, names, AS_OF)) == {
        ("<65", 2, Decimal("3050.00"), Decimal("3050.00")), ("otra", 1, None, None)}
