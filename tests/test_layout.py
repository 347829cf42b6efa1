"""Bucketed layout: joins on the bucket key need no shuffle, and jobs give the same rows."""

from __future__ import annotations

import datetime as dt
import uuid

from batchrules.plans.clinic import fines, payments
from batchrules.sources.layout import CatalogTables, write_bucketed_layout
from batchrules.sources.tables import tables
from tests.conftest import rows_of

AS_OF = dt.date(2026, 1, 20)


def _plan(df) -> str:
    df.createOrReplaceTempView("layout_plan_probe")
    return df.sparkSession.sql("EXPLAIN SELECT * FROM layout_plan_probe").first()[0]


def test_bucketed_copy_joins_without_shuffle(spark, odd, scratch_dir):
    db = f"layout_{uuid.uuid4().hex[:8]}"
    write_bucketed_layout(spark, tables(spark, odd), db, buckets=4, path=f"{scratch_dir}/{db}")
    cat = CatalogTables(spark, db)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = cat.pago_atencion.join(cat.atencion, on="ate_id")
        plan = _plan(joined)
        assert "SortMergeJoin" in plan
        assert "Exchange hashpartitioning(ate_id" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

    src = tables(spark, odd)
    esp_src, esp_cat = src.code_table("especialidad"), cat.code_table("especialidad")
    want = fines.late_payment_fines(src.paciente, src.atencion, src.pago_atencion, esp_src,
                                    AS_OF).collect()
    got = fines.late_payment_fines(cat.paciente, cat.atencion, cat.pago_atencion, esp_cat,
                                   AS_OF).collect()
    assert sorted(got) == sorted(want)
    # averages may differ in the last bit with the summation order
    want_b = rows_of(payments.patient_payment_behaviour(src.atencion, src.pago_atencion))
    got_b = rows_of(payments.patient_payment_behaviour(cat.atencion, cat.pago_atencion))
    assert got_b == want_b
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_tables_in_plain_folders(spark, odd, scratch_dir):
    # a copy of two tables laid out as folders without a suffix
    for name in ("medico", "unidad"):
        tables(spark, odd)[name].write.parquet(f"{scratch_dir}/{name}")
    plain = tables(spark, scratch_dir, suffix="")
    assert plain.medico.count() == tables(spark, odd).medico.count()
    assert plain.code_table("unidad").count() == 11
