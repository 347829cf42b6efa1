"""Aggregates over the rows so far of a key, payments settled oldest first, and dated rates."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from batchrules.operators.relational import running_aggregates
from batchrules.plans.bank.settlement import payments_oldest_first
from batchrules.plans.clinic.rates import daily_rates, overlapping_rate_periods

D = dt.date


def test_one_key_spreads_over_several_ranges(spark):
    rng = random.Random(3)
    rows = [(1 if i % 3 else rng.choice([None, 2, 3]), i, rng.choice([None, *range(-5, 9)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, i int, v int").repartition(5)
    want, so_far = set(), {}
    for k, i, v in rows:
        so_far.setdefault(k, []).append((v, i))
        known = [x for x, _ in so_far[k] if x is not None]
        high = max(so_far[k], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        want.add((k, i, v, len(so_far[k]), sum(known) if known else None, min(known, default=None), high))
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running_aggregates(df, "k", ["i"], n=(F.sum, F.lit(1)), total=(F.sum, F.col("v")), low=(F.min, F.col("v")),
                                 high=(F.max, F.struct("v", "i")))
        tasks = df.repartitionByRange("k", "i").where("k = 1").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert tasks > 2
    assert {(*r[:6], tuple(r.high)) for r in got.collect()} == want
    assert running_aggregates(df.limit(0), "k", ["i"], n=(F.sum, F.lit(1))).count() == 0


CUOTAS = ("nro_solic_credito long, nro_cuota int, fecha_venc_cuota date, fecha_pago_cuota date, "
          "valor_cuota decimal(10,0), monto_pagado decimal(10,0)")


def test_payments_settle_the_oldest_instalments(spark):
    credits = spark.createDataFrame([(1, 7), (2, 7), (2, 7), (3, 8)], "nro_solic_credito long, nro_cliente long")
    cuotas = spark.createDataFrame(
        # 100 due in January and 50 in February; 120 paid in March on the later one, 60 in April.
        [(1, 1, D(2025, 1, 5), D(2025, 4, 1), Decimal(100), Decimal(60)), (2, 1, D(2025, 2, 5), D(2025, 3, 1), Decimal(50), Decimal(120)),
         (2, 1, D(2025, 2, 5), D(2025, 3, 1), Decimal(50), Decimal(120)), (2, 2, D(2025, 3, 5), None, None, Decimal(9)),
         (1, 2, D(2025, 1, 9), D(2026, 2, 1), Decimal(-4), Decimal(500)),
         # Money without any debt, and a credit nobody owns.
         (3, 1, D(2025, 1, 1), D(2025, 1, 1), Decimal(0), Decimal(5)), (9, 1, D(2025, 1, 1), D(2025, 1, 1), Decimal(5), Decimal(5))], CUOTAS)
    got = sorted(map(tuple, payments_oldest_first(cuotas, credits, D(2026, 1, 20)).collect()))
    assert got == [
        (7, 1, D(2025, 3, 1), 2, 1, 1, 1, 100), (7, 2, D(2025, 3, 1), 2, 1, 2, 1, 20), (7, 3, D(2025, 4, 1), 1, 1, 2, 1, 30),
        (7, 4, D(2025, 4, 1), 1, 1, None, None, 30), (8, 1, D(2025, 1, 1), 3, 1, None, None, 5)]


def test_payments_add_up_against_a_loop(spark):
    rng = random.Random(8)
    day = lambda: D(2024, 1, 1) + dt.timedelta(rng.randrange(300))
    rows = [(c, n, day(), rng.choice([None, day(), day()]), Decimal(rng.randrange(0, 30)), Decimal(rng.randrange(0, 30)))
            for c in range(12) for n in range(20)]
    owner = {c: c % 3 for c in range(12)}
    want = set()
    for customer in range(3):
        own = [r for r in rows if owner[r[0]] == customer]
        debts = [[r[0], r[1], int(r[4])] for r in sorted(own, key=lambda r: (r[2], r[0], r[1])) if r[4] > 0]
        position = 0
        for r in sorted((r for r in own if r[3] and r[5] > 0), key=lambda r: (r[3], r[0], r[1])):
            left = int(r[5])
            while left:
                part = min(left, debts[0][2]) if debts else left
                position += 1
                want.add((customer, position, r[3], r[0], r[1], *(debts[0][:2] if debts else (None, None)), part))
                left -= part
                if debts:
                    debts[0][2] -= part
                    debts = debts if debts[0][2] else debts[1:]
    credits = spark.createDataFrame(list(owner.items()), "nro_solic_credito long, nro_cliente long")
    got = payments_oldest_first(spark.createDataFrame(rows, CUOTAS), credits, D(2026, 1, 20))
    assert {tuple(r) for r in got.collect()} == want


RATES = "esp_id int, desde date, hasta date, tarifa int"


def test_the_rate_that_began_last_counts(spark):
    rates = spark.createDataFrame(
        [(1, D(2025, 1, 1), None, 10), (1, D(2025, 1, 3), D(2025, 1, 4), 20), (1, D(2025, 1, 3), D(2025, 1, 3), 15),
         (2, D(2024, 12, 1), D(2025, 1, 2), 5), (2, D(2025, 1, 5), D(2025, 1, 4), 6), (2, D(2025, 1, 6), D(2025, 1, 9), 7)], RATES)
    got = sorted(map(tuple, daily_rates(rates, D(2025, 1, 1), D(2025, 1, 6)).collect()))
    first, inner = D(2025, 1, 1), D(2025, 1, 3)
    assert got == [(1, D(2025, 1, d), begin, rate) for d, begin, rate in
                   [(1, first, 10), (2, first, 10), (3, inner, 20), (4, inner, 20), (5, first, 10), (6, first, 10)]] + [
        (2, D(2025, 1, 1), D(2024, 12, 1), 5), (2, D(2025, 1, 2), D(2024, 12, 1), 5), (2, D(2025, 1, 6), D(2025, 1, 6), 7)]
    assert sorted(tuple(r) for r in overlapping_rate_periods(rates).collect()) == [
        (1, inner, inner, 15, 1), (1, inner, D(2025, 1, 4), 20, 2)]
