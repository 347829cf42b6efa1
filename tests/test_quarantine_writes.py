"""Quarantine and clean-table writes: bad rows apart, clean rows complete, nothing lost."""

from __future__ import annotations

import datetime as dt

from batchrules.plans.bank import portfolio
from batchrules.plans.clinic import payments, visits
from batchrules.sources.sinks import current_path
from batchrules.sources.tables import tables


def _published(spark, target):
    return spark.read.parquet(current_path(spark, target))


def test_clean_visits_written(spark, odd, scratch_dir):
    t = tables(spark, odd)
    target = f"{scratch_dir}/atencion_limpia"
    visits.write_clean_visits(t.atencion, target)
    stored = _published(spark, target)
    assert stored.count() == t.atencion.distinct().count()
    assert stored.select("ate_id").distinct().count() == stored.count()


def test_credit_quarantine_splits_all_credits(spark, odd, scratch_dir):
    t = tables(spark, odd)
    # an invented credit whose owner does not exist
    orphan = spark.createDataFrame([(999_999_990, 424_242, 1, dt.date(2025, 5, 5), None)],
                                   t.credito_cliente.schema)
    credits = t.credito_cliente.unionByName(orphan)
    bad, good = f"{scratch_dir}/bad", f"{scratch_dir}/good"
    portfolio.write_credit_quarantine(credits, t.cliente, bad, good)
    n_bad, n_good = _published(spark, bad).count(), _published(spark, good).count()
    assert n_bad >= 1
    assert n_bad + n_good == credits.distinct().count()
    owners = {r[0] for r in t.cliente.select("nro_cliente").collect()}
    assert all(r[0] not in owners for r in _published(spark, bad).select("nro_cliente").collect())


def test_payment_quarantine_splits_all_payments(spark, odd, scratch_dir):
    t = tables(spark, odd)
    bad, good = f"{scratch_dir}/bad", f"{scratch_dir}/good"
    payments.write_payment_quarantine(t.pago_atencion, t.atencion, bad, good)
    n_bad, n_good = _published(spark, bad).count(), _published(spark, good).count()
    assert n_bad > 0 and n_bad + n_good == t.pago_atencion.distinct().count()


def test_visit_quarantine_keeps_clean_visits_apart(spark, odd, scratch_dir):
    t = tables(spark, odd)
    bad, good = f"{scratch_dir}/bad", f"{scratch_dir}/good"
    visits.write_visit_quarantine(t.atencion, t.paciente, t.medico, t.code_table("especialidad"),
                                  bad, good)
    bad_ids = {r[0] for r in _published(spark, bad).select("ate_id").collect()}
    good_ids = {r[0] for r in _published(spark, good).select("ate_id").collect()}
    assert bad_ids and not bad_ids & good_ids
    assert len(bad_ids | good_ids) == t.atencion.select("ate_id").distinct().count()
