"""Payment curves, shared patients, merged patient counts and mistyped customers on small rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from batchrules.plans.bank.mistyped import mistyped_customers, one_typing_error
from batchrules.plans.clinic import patterns

D = dt.date


def test_payment_curve_with_ties_and_open_bills(spark):
    visits = spark.createDataFrame([(i, 1, 1, 100, D(2025, 1, 1)) for i in (1, 2, 3, 4, 5, 5, 7)] + [(6, 1, 1, 100, D(2025, 2, 1))],
                                   "ate_id long, pac_run long, med_run long, esp_id int, fecha_atencion date")
    at = lambda *d: dt.datetime(*d)
    # Two paid after 10 days, one before the visit, one in the future, one open since 1 January, one since 1 February.
    paid = [(1, at(2025, 1, 11)), (2, at(2025, 1, 11, 23)), (3, at(2024, 12, 1)), (4, at(2026, 1, 1)), (5, None), (5, None), (6, None), (9, None)]
    payments = spark.createDataFrame([(i, at(2025, 1, 1), p) for i, p in paid], "ate_id long, fecha_venc_pago timestamp_ntz, fecha_pago timestamp_ntz")
    got = sorted(map(tuple, patterns.bill_payment_curve(visits, payments, D(2025, 2, 5)).collect()))
    assert [r[:4] for r in got] == [(2025, 0, 6, 1), (2025, 10, 4, 2)]
    assert [r[4] for r in got] == pytest.approx([1 / 6, 1 - 5 / 6 * 2 / 4])


def test_patients_of_any_span_come_from_daily_summaries(spark, scratch_dir):
    rng = random.Random(5)
    rows = [(rng.randrange(3000), D(2024, 1, 1) + dt.timedelta(rng.choice([*range(60), *range(130, 200)]))) for _ in range(8000)]
    visits = spark.createDataFrame(rows, "pac_run long, fecha_atencion date")
    half = F.col("fecha_atencion") < F.lit(D(2024, 2, 10))
    patterns.add_daily_summaries(visits.where(half), scratch_dir)
    patterns.add_daily_summaries(visits.where(~half), scratch_dir)
    stored = spark.read.parquet(scratch_dir)
    assert stored.count() == len({d for _, d in rows})
    got = patterns.distinct_patients_by_month_range(stored).collect()
    assert len(got) == 7 * 8 // 2
    for r in got:
        exact = len({p for p, d in rows if r.desde <= d < (r.hasta + dt.timedelta(32)).replace(day=1)})
        assert r.pacientes_aprox == pytest.approx(exact, rel=0.05, abs=1)
    first, last = D(2024, 1, 20), D(2024, 2, 20)
    assert patterns.distinct_patients(stored, first, last) == pytest.approx(len({p for p, d in rows if first <= d <= last}), rel=0.05)
    assert patterns.distinct_patients(stored, D(2020, 1, 1), D(2020, 2, 1)) == 0


def close(a, b):
    if a == b or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1:
        return True
    if len(a) == len(b):
        return any(a[:i] + a[i + 1] + a[i] + a[i + 2:] == b for i in range(len(a) - 1))
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_mistyped_customers(spark):
    rng = random.Random(6)
    rows = []
    for i in range(150):
        run, name = str(rng.randrange(1000, 1300)), rng.choice(["Pérez", "perez ", "Prez", "Soto", "Sota", "Osto", ""])
        rows.append((i, int(run), rng.choice(["Ana", " ANA", "Eva"]), name))
    rows += [(200, None, "Ana", "Soto"), (201, 1111, None, "Soto")]
    norm = [(i, str(r), f.strip().lower(), n.strip().lower()) for i, r, f, n in rows if r is not None and f is not None]
    group = {i: i for i, *_ in norm}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, r, f, n in norm:
        for j, r2, f2, n2 in norm:
            if i < j and f == f2 and close(r, r2) and close(n, n2):
                a, b = sorted((find(i), find(j)))
                group[b] = a
    people = {i: find(i) for i in group}
    several = {i: p for i, p in people.items() if list(people.values()).count(p) > 1}
    df = spark.createDataFrame(rows, "entrada long, numrun long, pnombre string, appaterno string")
    assert {(r.entrada, r.persona) for r in mistyped_customers(df).collect()} == set(several.items())
    assert 0 < len(several) < len(norm)


def test_typing_errors(spark):
    pairs = [("ab", "ba"), ("abc", "acb"), ("abcd", "badc"), ("", "a"), ("", ""), ("a", "b"), ("abc", "cba"), ("ab", "abcd"), ("aab", "ab")]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert [r[0] for r in df.select(one_typing_error(F.col("a"), F.col("b"))).collect()] == [close(*p) for p in pairs]
