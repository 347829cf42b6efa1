"""Streaming jobs: arriving files in several batches, a restart, and the batch result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from batchrules.plans.clinic import fines, roster
from batchrules.sources.schemas import INPUT_SCHEMAS, INSTALMENT_EVENTS, OUTPUT_SCHEMAS
from batchrules.sources.tables import tables
from batchrules.streaming import bank
from batchrules.streaming import clinic as streaming

AS_OF = dt.date(2026, 1, 20)


def _arrive(df, source: str, parts: int) -> None:
    """Append ``df`` to ``source`` as several new files."""
    df.repartition(parts).write.mode("append").parquet(source)


def _halves(df):
    first, second = df.randomSplit([0.5, 0.5], seed=7)
    # the second delivery repeats part of the first, as repeated loads do
    return first, second.unionByName(first.limit(50))


def test_visit_dedup_stream_with_restart(spark, odd, scratch_dir):
    t = tables(spark, odd)
    first, second = _halves(t.atencion)
    src, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _arrive(first, src, 3)
    streaming.start_visit_dedup(spark, src, out, ckpt, max_files_per_trigger=1) \
        .awaitTermination()
    _arrive(second, src, 3)
    streaming.start_visit_dedup(spark, src, out, ckpt, max_files_per_trigger=1) \
        .awaitTermination()
    got = streaming.read_output(spark, out, "atencion")
    ids = [r["ate_id"] for r in got.select("ate_id").collect()]
    assert len(ids) == len(set(ids))
    assert sorted(got.collect()) == sorted(t.atencion.dropDuplicates(["ate_id"]).collect())


def test_doctor_counts_stream_with_restart(spark, odd, scratch_dir):
    t = tables(spark, odd)
    first, second = _halves(t.atencion)
    src, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _arrive(first, src, 2)
    streaming.start_doctor_visit_counts(spark, src, out, ckpt, AS_OF,
                                        max_files_per_trigger=1).awaitTermination()
    _arrive(second, src, 2)
    streaming.start_doctor_visit_counts(spark, src, out, ckpt, AS_OF,
                                        max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in streaming.current_doctor_visit_counts(spark, out).collect())
    want = sorted(tuple(r) for r in roster.doctor_visit_counts(t.medico, t.atencion, AS_OF)
                  .where("total_aten_medicas > 0").select("med_run", "total_aten_medicas")
                  .collect())
    in_medico = {r[0] for r in t.medico.select("med_run").collect()}
    assert [r for r in got if r[0] in in_medico] == want


def test_fines_stream_equals_batch(spark, odd, scratch_dir):
    t = tables(spark, odd)
    esp = t.code_table("especialidad")
    first, second = _halves(t.pago_atencion)
    src, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _arrive(first, src, 2)
    streaming.start_late_payment_fines(spark, src, out, ckpt, t.paciente, t.atencion, esp,
                                       AS_OF, max_files_per_trigger=1).awaitTermination()
    _arrive(second, src, 2)
    streaming.start_late_payment_fines(spark, src, out, ckpt, t.paciente, t.atencion, esp,
                                       AS_OF, max_files_per_trigger=1).awaitTermination()
    got = streaming.read_output(spark, out).select(*fines.FINE_COLUMNS).collect()
    want = fines.late_payment_fines(t.paciente, t.atencion, t.pago_atencion, esp, AS_OF,
                                    numbered=False).collect()
    assert sorted(map(tuple, got), key=lambda r: r[3]) == sorted(map(tuple, want),
                                                               key=lambda r: r[3])
    assert len({r["ate_id"] for r in got}) == len(got)


def test_counts_before_any_batch_are_empty(spark, scratch_dir):
    got = streaming.current_doctor_visit_counts(spark, f"{scratch_dir}/nothing_yet")
    assert got.count() == 0 and got.columns == ["med_run", "total_aten_medicas"]


def test_visits_and_payments_match_whichever_comes_first(spark, scratch_dir):
    day, due = dt.date(2025, 3, 1), dt.datetime(2025, 4, 1)
    visits, payments, out, ckpt = (f"{scratch_dir}/{n}" for n in ("visits", "payments", "out", "ckpt"))

    def deliver(visit_ids, payment_ids):
        _arrive(spark.createDataFrame([(i, 10 + i, 1, 100, day) for i in visit_ids], INPUT_SCHEMAS["atencion"]), visits, 1)
        _arrive(spark.createDataFrame([(i, due, None) for i in payment_ids], INPUT_SCHEMAS["pago_atencion"]), payments, 1)
        streaming.start_visit_payment_match(spark, visits, payments, out, ckpt).awaitTermination()
        found = streaming.matched_and_waiting(spark, out, ckpt).collect()
        assert len({r["ate_id"] for r in found}) == len(found)
        return {r["ate_id"]: r["estado"] for r in found}

    assert deliver([1, 1, 2, 3], [1, 4, 4]) == {1: "ambos", 2: "sin_pago", 3: "sin_pago", 4: "sin_atencion"}
    # after a restart: late partners on both sides, and copies of rows seen before
    assert deliver([1, 4, 5], [1, 2]) == {1: "ambos", 2: "ambos", 3: "sin_pago", 4: "ambos", 5: "sin_pago"}
    row = streaming.matched_and_waiting(spark, out, ckpt).where("ate_id = 4").first()
    assert tuple(row) == (4, 14, day, due, None, "ambos")


def test_arrears_alerts_are_raised_and_closed_as_events_arrive(spark, scratch_dir):
    src, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    due = dt.date(2025, 3, 10)

    def announced(number, value, on=dt.date(2025, 2, 8), until=due):
        return "cuota", on, 7, number, until, None if value is None else Decimal(value)

    def paid(number, on):
        return "pago", on, 7, number, None, None

    def deliver(events, last_day):
        _arrive(spark.createDataFrame([*events, ("fin_dia", last_day, None, None, None, None)], INSTALMENT_EVENTS), src, 1)
        bank.start_arrears_alerts(spark, src, out, ckpt).awaitTermination()
        return {r["nro_cuota"]: tuple(r)[2:] for r in bank.current_alerts(spark, out).collect()}

    # 1 never paid, 2 paid on its due date, 3 paid late, 4 paid before it is announced, 5 due later, 6 without a value
    first = [announced(1, 100), announced(1, 100), announced(2, 200), announced(3, 300), announced(6, None),
             paid(2, due), paid(4, dt.date(2025, 1, 5))]
    assert deliver(first, due) == {}
    second = [paid(3, dt.date(2025, 3, 12)), paid(3, dt.date(2025, 3, 12)), announced(4, 400, dt.date(2025, 3, 12), dt.date(2025, 3, 20)),
              announced(5, 500, dt.date(2025, 3, 12), dt.date(2025, 4, 11))]
    alert = due + dt.timedelta(days=1)
    open_alerts = {1: (100, alert, None), 3: (300, alert, dt.date(2025, 3, 12)), 6: (None, alert, None)}
    assert deliver(second, dt.date(2025, 3, 12)) == open_alerts
    # nothing but the days goes on: the next instalment's alert comes all the same
    assert deliver([paid(1, dt.date(2025, 4, 12))], dt.date(2025, 4, 12)) == open_alerts | {
        1: (100, alert, dt.date(2025, 4, 12)), 5: (500, dt.date(2025, 4, 12), None)}
    assert spark.read.parquet(out).where("fecha_cierre is null").count() == 4  # each alert once


def test_a_repeated_batch_of_events_adds_no_alert_twice(spark, scratch_dir):
    out, store, due = f"{scratch_dir}/out", f"{scratch_dir}/store", dt.date(2025, 3, 10)

    def batch(number, *rows):
        events = spark.createDataFrame(rows, INSTALMENT_EVENTS).withColumn("momento", F.col("dia"))
        bank._add_batch(events, number, out, store)

    announced = [("cuota", dt.date(2025, 2, 8), 7, n, due, Decimal(100)) for n in range(1, 4)]
    for _ in range(2):
        batch(0, *announced)
    for _ in range(2):  # nothing arrives for the instalments, but time goes on
        batch(1, ("fin_dia", dt.date(2025, 3, 13), None, None, None, None))
    assert spark.read.parquet(out).count() == 3
    batch(2, ("pago", dt.date(2025, 3, 14), 7, 2, None, None), ("pago", due, 7, 3, None, None))  # the second is too late
    got = {r["nro_cuota"]: r["fecha_cierre"] for r in bank.current_alerts(spark, out).collect()}
    assert got == {1: None, 2: dt.date(2025, 3, 14), 3: None}


def test_rows_matched_in_a_repeated_batch_are_added_once(spark, scratch_dir):
    out, ckpt, day = f"{scratch_dir}/out", f"{scratch_dir}/ckpt", dt.date(2025, 3, 1)
    schema = OUTPUT_SCHEMAS["cruce_atencion_pago"]
    visits = [(i, 10 + i, day, None, None, "sin_pago") for i in (1, 2, 2)]
    payments = [(i, None, None, dt.datetime(2025, 4, 1), None, "sin_atencion") for i in (2, 3)]
    for number, rows in enumerate([visits, visits, payments, visits]):
        for _ in range(2):
            streaming._add_matches(spark.createDataFrame(rows, schema), number, out, f"{ckpt}/cruces")
    assert sorted((r["ate_id"], r["estado"]) for r in spark.read.parquet(out).collect()) == [
        (1, "sin_pago"), (2, "ambos"), (2, "sin_pago"), (3, "sin_atencion")]
    assert sorted((r["ate_id"], r["estado"]) for r in streaming.matched_and_waiting(spark, out, ckpt).collect()) == [
        (1, "sin_pago"), (2, "ambos"), (3, "sin_atencion")]
