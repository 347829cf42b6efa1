"""Late-payment risk model: held-out accuracy against the base-rate predictor."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from batchrules.plans.clinic import risk
from batchrules.sources.tables import tables

AS_OF = dt.date(2026, 1, 20)


def test_held_out_no_worse_than_base_rate(spark, sf001):
    t = tables(spark, sf001)
    feats = risk.bill_features(t.atencion, t.pago_atencion, t.paciente, t.medico, AS_OF)
    closed = feats.where("_closed").withColumn("_fold", F.abs(F.xxhash64("ate_id")) % 5)
    train, test = closed.where("_fold > 0"), closed.where("_fold = 0")
    model = risk.fit_risk_model(train)
    scored = risk.score(model, test).select("tarde", "prob_tarde").collect()
    base = sum(r["tarde"] for r in train.select("tarde").collect()) / train.count()

    def logloss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(logloss(r["prob_tarde"], r["tarde"]) for r in scored) / len(scored)
    base_loss = sum(logloss(base, r["tarde"]) for r in scored) / len(scored)
    assert model_loss <= base_loss + 0.01
    accuracy = sum((r["prob_tarde"] >= 0.5) == (r["tarde"] == 1) for r in scored) / len(scored)
    assert accuracy >= max(base, 1 - base) - 0.02


def test_learns_a_planted_cause_and_past_due_bills_are_certain(spark):
    """Made-up clinic: bills of specialty 100 are paid late, those of 200 on time."""
    day = dt.datetime(2025, 1, 1)
    visits, payments = [], []
    for i in range(400):
        due = day + dt.timedelta(days=i % 300)
        late = i % 2 == 0
        visits.append((i, i % 40, 1, 100 if late else 200, (due - dt.timedelta(days=30)).date()))
        payments.append((i, due, due + dt.timedelta(days=5 if late else -5)))
    for i, (due, esp) in enumerate([(dt.datetime(2026, 2, 9), 100), (dt.datetime(2026, 2, 9), 200),
                                    (dt.datetime(2025, 12, 1), 200)], 1000):
        visits.append((i, 100 + i, 1, esp, (due - dt.timedelta(days=30)).date()))
        payments.append((i, due, None))
    out = risk.late_payment_risk(
        spark.createDataFrame(visits, "ate_id long, pac_run long, med_run long, esp_id int, fecha_atencion date"),
        spark.createDataFrame(payments, "ate_id long, fecha_venc_pago timestamp_ntz, fecha_pago timestamp_ntz"),
        spark.createDataFrame([(1, day.date())], "pac_run long, fecha_nacimiento date"),
        spark.createDataFrame([(1, 100)], "med_run long, uni_id int"), AS_OF)
    got = {r["ate_id"]: r["prob_tarde"] for r in out.collect()}
    assert set(got) == {1000, 1001, 1002} and got[1002] == 1.0
    assert got[1000] > 0.8 and got[1001] < 0.2


def test_scores_open_bills_only(spark, sf0001):
    t = tables(spark, sf0001)
    out = risk.late_payment_risk(t.atencion, t.pago_atencion, t.paciente, t.medico, AS_OF)
    rows = out.collect()
    assert rows and all(0.0 <= r["prob_tarde"] <= 1.0 for r in rows)
    cutoff = dt.datetime(2026, 1, 21)
    paid = {r["ate_id"] for r in t.pago_atencion.where(
        F.col("fecha_pago") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
        .select("ate_id").collect()}
    assert not paid & {r["ate_id"] for r in rows}
    assert len({r["ate_id"] for r in rows}) == len(rows)
