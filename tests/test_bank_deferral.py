"""Instalment deferral: golden requests, rejects, settlement scope and sequential rounds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from batchrules.plans.bank import deferral

AS_OF = dt.date(2026, 1, 20)
CLIENTE = ("nro_cliente bigint, numrun bigint, dvrun string, pnombre string, snombre string, "
           "appaterno string, apmaterno string, cod_tipo_cliente int")
CREDITO = ("nro_solic_credito bigint, nro_cliente bigint, cod_credito int, "
           "fecha_solic_cred date, monto_solicitado decimal(10,0)")
CUOTA = ("nro_solic_credito bigint, nro_cuota int, fecha_venc_cuota date, "
         "valor_cuota decimal(10,0), fecha_pago_cuota date, monto_pagado decimal(10,0)")
REQ = "nro_solic_credito bigint, n int"

d = dt.date
# (credit, code, c, n, (last number, last due, last value))
CASES = [
    (1, 1, 1, 2, (12, d(2026, 1, 30), 100100)),
    (2, 1, 1, 1, (12, d(2026, 1, 30), 100100)),
    (3, 2, 2, 1, (36, d(2028, 12, 1), 105555)),
    (4, 3, 1, 1, (6, d(2026, 4, 30), 50000)),
    (5, 1, 1, 3, (6, d(2026, 4, 15), 50000)),
    (6, 4, 1, 1, (6, d(2026, 4, 15), 50000)),
    (7, 2, 0, 1, (6, d(2026, 4, 15), 50000)),
    (8, 2, 2, 0, (6, d(2026, 4, 15), 50000)),
    (9, 2, 1, 1, None),
]


@pytest.fixture()
def golden(spark):
    # Invented customers, credits and instalments; one customer per case.
    clientes, creditos, cuotas, reqs = [], [], [], []
    for credit, code, c, n, last in CASES:
        owner = 100 + credit
        clientes.append((owner, 1000 + credit, "1", f"N{credit}", None, f"S{credit}", None, 1))
        creditos.append((credit, owner, code, d(2024, 5, 1), Decimal(1000)))
        for k in range(c):
            creditos.append((1000 + 10 * credit + k, owner, 1, d(2025, 6, 1), Decimal(1000)))
        if last:
            number, due, value = last
            cuotas.append((credit, number - 1, d(2020, 1, 1), Decimal(value), None, None))
            cuotas.append((credit, number, due, Decimal(value), None, None))
        reqs.append((credit, n))
    # an unrelated credit whose instalment 36 must stay unpaid
    cuotas.append((99, 36, d(2027, 1, 1), Decimal(7), None, None))
    cuotas.append(cuotas[0])  # exact repeated instalment counts once
    reqs.append((404, 1))     # a credit that does not exist
    clientes_df = spark.createDataFrame(clientes, CLIENTE)
    creditos_df = spark.createDataFrame(creditos + [(99, 999, 1, d(2025, 1, 1), None)], CREDITO)
    return (spark.createDataFrame(cuotas, CUOTA), creditos_df, clientes_df,
            spark.createDataFrame(reqs, REQ))


def test_golden_deferral(golden):
    result = deferral.defer_installments(*golden, AS_OF)
    rows = {(r["nro_solic_credito"], r["nro_cuota"]): r for r in result.instalments.collect()}
    new = {k: (r["fecha_venc_cuota"], r["valor_cuota"]) for k, r in rows.items()
           if r["fecha_venc_cuota"] > d(2026, 1, 30) or k[0] in (5, 6)}
    assert new[(1, 13)] == (d(2026, 2, 28), Decimal(100601))
    assert new[(1, 14)] == (d(2026, 3, 31), Decimal(100601))
    assert new[(2, 13)] == (d(2026, 2, 28), Decimal(100100))
    assert new[(3, 37)] == (d(2029, 1, 1), Decimal(106611))
    assert new[(4, 7)] == (d(2026, 5, 31), Decimal(51000))
    assert [new[(5, k)] for k in (7, 8, 9)] == [
        (d(2026, 5, 15), None), (d(2026, 6, 15), None), (d(2026, 7, 15), None)]
    assert new[(6, 7)] == (d(2026, 5, 15), None)
    assert (7, 7) not in rows and (8, 7) not in rows
    assert (rows[(3, 36)]["fecha_pago_cuota"], rows[(3, 36)]["monto_pagado"]) == \
        (d(2028, 12, 1), Decimal(105555))
    assert (rows[(8, 6)]["fecha_pago_cuota"], rows[(8, 6)]["monto_pagado"]) == \
        (d(2026, 4, 15), Decimal(50000))
    assert rows[(99, 36)]["fecha_pago_cuota"] is None
    assert rows[(1, 12)]["fecha_pago_cuota"] is None
    assert len(rows) == result.instalments.count()
    rejects = {r["nro_solic_credito"]: r["reason"] for r in result.rejects.collect()}
    assert rejects == {9: "no_instalments", 404: "no_instalments"}


def test_golden_summary(golden):
    result = deferral.defer_installments(*golden, AS_OF)
    s = {r["nro_solic_credito"]: r for r in result.summary.collect()}
    assert set(s) == {1, 2, 3, 4, 5, 6, 7, 8}
    assert (s[1]["nro_ultima_cuota"], s[1]["fecha_ultima_cuota"], s[1]["valor_cuota"],
            s[1]["interes"], s[1]["accion"]) == (14, d(2026, 3, 31), Decimal(100100),
                                                 Decimal("1.005"), "extend")
    assert (s[3]["total_creditos"], s[3]["accion"]) == (2, "settle_and_extend")
    assert (s[7]["nro_ultima_cuota"], s[7]["accion"]) == (6, "none")
    assert s[5]["interes"] is None and s[6]["interes"] is None
    assert s[1]["nombre_cliente"] == "N1 S1"


def test_rejects_reasons(spark, golden):
    cuotas, creditos, clientes, _ = golden
    reqs = spark.createDataFrame([(1, None), (2, 1), (2, 2), (9, 1)], REQ)
    orphan = spark.createDataFrame([(50, 777, 1, d(2025, 1, 1), Decimal(1))], CREDITO)
    cuotas2 = cuotas.unionByName(spark.createDataFrame(
        [(50, 1, d(2026, 1, 1), Decimal(1), None, None)], CUOTA))
    reqs = reqs.unionByName(spark.createDataFrame([(50, 1)], REQ))
    result = deferral.defer_installments(cuotas2, creditos.unionByName(orphan), clientes, reqs,
                                         AS_OF)
    got = {(r["nro_solic_credito"], r["n"], r["reason"]) for r in result.rejects.collect()}
    assert got == {(1, None, "null_n"), (2, 1, "repeated_request"), (2, 2, "repeated_request"),
                   (9, 1, "no_instalments"), (50, 1, "no_customer")}


def test_sequential_rounds_equal_chained_runs(spark, golden, scratch_dir):
    cuotas, creditos, clientes, reqs = golden
    rounds = [reqs, reqs]
    seq = deferral.sequential_deferrals(spark, cuotas, creditos, clientes, rounds, AS_OF,
                                        work_dir=scratch_dir)
    once = deferral.defer_installments(cuotas, creditos, clientes, reqs, AS_OF).instalments
    twice = deferral.defer_installments(once, creditos, clientes, reqs, AS_OF).instalments
    assert sorted(seq.collect()) == sorted(twice.collect())
    numbers = {r["nro_cuota"] for r in seq.where("nro_solic_credito = 1").collect()}
    assert numbers == {11, 12, 13, 14, 15, 16}


def test_write_deferral_publishes_all_three_and_keeps_input(spark, golden, scratch_dir):
    from batchrules.sources.schemas import OUTPUT_SCHEMAS
    from batchrules.sources.sinks import current_path, read_table

    cuotas, creditos, clientes, reqs = golden
    before = sorted(cuotas.collect())
    result = deferral.defer_installments(cuotas, creditos, clientes, reqs, AS_OF)
    deferral.write_deferral(result, scratch_dir)
    stored = read_table(spark, f"{scratch_dir}/cuota_credito_cliente",
                        OUTPUT_SCHEMAS["cuota_credito_cliente"])
    assert sorted(stored.collect()) == sorted(result.instalments.collect())
    for name in ("resumen", "rechazos"):
        assert current_path(spark, f"{scratch_dir}/{name}") is not None
    assert sorted(cuotas.collect()) == before
