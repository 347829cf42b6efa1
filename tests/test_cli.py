"""The command line runs a job with its checked write and reports it."""

from __future__ import annotations

import pytest

from batchrules.__main__ import _parse, run
from batchrules.plans.bank import loyalty


def arguments(job, tables, target, *more):
    return _parse([job, "--tables", tables, "--target", target, "--as-of", "2026-01-20", *more])


def test_the_processing_date_is_required():
    with pytest.raises(SystemExit):
        _parse(["late_payment_fines", "--tables", "/t", "--target", "/o"])


def test_points_for_chosen_runs(spark, odd, scratch_dir):
    everyone = loyalty.loyalty_points_query(spark, odd).first()
    run_number = int("".join(c for c in everyone["run_cliente"].split("-")[0] if c.isdigit()))
    run(spark, arguments("loyalty_points", odd, f"{scratch_dir}/points", "--runs", f"{run_number},1"))
    stored = spark.read.parquet(f"{scratch_dir}/points").collect()
    assert stored and {r["run_cliente"] for r in stored} == {everyone["run_cliente"]}


def test_roster_recreates_its_catalog_table(spark, odd, scratch_dir):
    name = "medico_servicio_comunidad_cli"
    report = run(spark, arguments("community_service_roster", odd, f"{scratch_dir}/roster", "--table-name", name))
    if report["published"]:
        assert spark.table(name).count() == report["counts"]["rows"]
        spark.sql(f"DROP TABLE {name}")
    else:
        assert report["reason"]


def test_visit_writes(spark, odd, scratch_dir):
    for job in ("clean_visits", "visit_quarantine"):
        assert run(spark, arguments(job, odd, f"{scratch_dir}/{job}"))["written_to"]
    from batchrules.sources.sinks import current_path

    parts = [spark.read.parquet(current_path(spark, f"{scratch_dir}/{p}")).select("ate_id").distinct().count()
             for p in ("clean_visits", "visit_quarantine/clean", "visit_quarantine/quarantine")]
    assert parts[0] == parts[1] + parts[2]


def test_fines_job_publishes(spark, odd, scratch_dir):
    report = run(spark, arguments("late_payment_fines", odd, f"{scratch_dir}/pago_moroso"))
    assert report["published"] and report["counts"]["rows"] > 0


def test_credentials_report_has_no_passwords(spark, odd, scratch_dir):
    report = run(spark, arguments("employee_credentials", odd, f"{scratch_dir}/usuario_clave"))
    assert report["published"]
    from batchrules.plans.hr.credentials import employee_credentials_query
    passwords = {r[0] for r in employee_credentials_query(spark, odd)
                 .select("clave_usuario").collect()}
    text = str(report)
    assert not [p for p in passwords if p in text]


def test_one_credit_deferred(spark, odd, scratch_dir):
    from batchrules.plans.bank.portfolio import last_installment_per_credit_query
    from batchrules.sources.sinks import current_path

    # a credit of a customer with credits in the prior year, so that the rule defers it
    credit = spark.read.parquet(f"{odd}/credito_cliente.parquet").where("year(fecha_solic_cred) = 2025 and cod_credito = 2") \
        .join(last_installment_per_credit_query(spark, odd).select("nro_solic_credito"), "nro_solic_credito") \
        .orderBy("nro_solic_credito").first()["nro_solic_credito"]
    report = run(spark, arguments("defer_installments", odd, f"{scratch_dir}/deferral", "--credit", str(credit), "--n", "2"))
    assert report["rejected"] == 0
    before = spark.read.parquet(f"{odd}/cuota_credito_cliente.parquet").where(f"nro_solic_credito = {credit}").distinct()
    table = spark.read.parquet(current_path(spark, f"{scratch_dir}/deferral/cuota_credito_cliente"))
    assert table.where(f"nro_solic_credito = {credit}").count() == before.count() + 2


def test_one_credit_needs_its_number_of_instalments(spark, odd, scratch_dir):
    with pytest.raises(SystemExit):
        run(spark, arguments("defer_installments", odd, scratch_dir, "--credit", "2001"))


@pytest.mark.parametrize("job, table, key", [("credit_quarantine", "credito_cliente", "nro_solic_credito"),
                                             ("payment_quarantine", "pago_atencion", "ate_id")])
def test_orphans_written_apart(spark, odd, scratch_dir, job, table, key):
    from batchrules.sources.sinks import current_path

    run(spark, arguments(job, odd, f"{scratch_dir}/{job}"))
    bad, good = ({r[0] for r in spark.read.parquet(current_path(spark, f"{scratch_dir}/{job}/{part}")).select(key).collect()}
                 for part in ("quarantine", "clean"))
    assert not bad & good
    assert bad | good == {r[0] for r in spark.read.parquet(f"{odd}/{table}.parquet").select(key).collect()}
