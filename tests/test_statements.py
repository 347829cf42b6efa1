"""Account statements, care episodes and stored points, on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from batchrules.plans.bank import loyalty, portfolio
from batchrules.plans.clinic import visits

D = dt.date


def test_account_statement(spark):
    credits = spark.createDataFrame([(1, 7), (2, 7), (2, 7), (3, 8)], "nro_solic_credito long, nro_cliente long")
    cuotas = spark.createDataFrame(
        [(1, 1, D(2025, 1, 5), D(2025, 1, 5), Decimal(100), Decimal(60)), (1, 2, D(2025, 2, 5), None, None, None),
         (2, 1, D(2025, 1, 5), D(2025, 1, 2), Decimal(50), None), (2, 1, D(2025, 1, 5), D(2025, 1, 2), Decimal(50), None),
         (3, 1, D(2026, 1, 21), D(2026, 1, 20), Decimal(10), Decimal(10)), (9, 1, D(2025, 1, 1), None, Decimal(5), None)],
        "nro_solic_credito long, nro_cuota int, fecha_venc_cuota date, fecha_pago_cuota date, "
        "valor_cuota decimal(10,0), monto_pagado decimal(10,0)")
    got = sorted(tuple(r) for r in portfolio.customer_account_statement(cuotas, credits, D(2026, 1, 20)).collect())
    assert got == [
        (7, 1, D(2025, 1, 2), "abono", 2, 1, None, 0), (7, 2, D(2025, 1, 5), "cargo", 1, 1, 100, 100),
        (7, 3, D(2025, 1, 5), "cargo", 2, 1, 50, 150), (7, 4, D(2025, 1, 5), "abono", 1, 1, 60, 90),
        (7, 5, D(2025, 2, 5), "cargo", 1, 2, None, 90), (8, 1, D(2026, 1, 20), "abono", 3, 1, 10, -10)]


def test_care_episodes(spark):
    rows = [(1, 5, 1, 100, D(2025, 1, 1)), (2, 5, 2, None, D(2025, 1, 31)), (2, 5, 2, None, D(2025, 1, 31)),
            (3, 5, 2, 100, D(2025, 3, 3)), (4, 6, 1, None, D(2025, 1, 1)), (5, 5, 1, 200, D(2025, 1, 1))]
    df = spark.createDataFrame(rows, "ate_id long, pac_run long, med_run long, esp_id int, fecha_atencion date")
    assert sorted(tuple(r) for r in visits.patient_care_episodes(df).collect()) == [
        (5, D(2025, 1, 1), D(2025, 1, 31), 3, 2, 2), (5, D(2025, 3, 3), D(2025, 3, 3), 1, 1, 1),
        (6, D(2025, 1, 1), D(2025, 1, 1), 1, 1, 0)]


def test_published_points_are_the_run(spark, odd):
    stored = loyalty.loyalty_points_published_query(spark, odd)
    run = loyalty.loyalty_points_query(spark, odd)
    assert stored.columns == run.columns
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, run.collect()))
