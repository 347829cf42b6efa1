"""Loyalty points: hand-derived boundary cases and the SQL statement."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from batchrules.plans import sql_text
from batchrules.plans.bank import loyalty
from tests.conftest import assert_same_rows, duck

AS_OF = dt.date(2026, 1, 20)
CLIENTE = ("nro_cliente bigint, numrun bigint, dvrun string, pnombre string, snombre string, "
           "appaterno string, apmaterno string, cod_tipo_cliente int")
CREDITO = ("nro_solic_credito bigint, nro_cliente bigint, cod_credito int, "
           "fecha_solic_cred date, monto_solicitado decimal(10,0)")


@pytest.fixture()
def small(spark):
    # Invented customers and credits, built for the boundary cases.
    tipos = spark.createDataFrame(
        [(1, "Trabajadores dependientes"), (2, "Trabajadores independientes")],
        "cod_tipo_cliente int, nombre_tipo_cliente string")
    clientes = spark.createDataFrame([
        (1, 12345678, "5", "Luis", None, "Rojas", "Vega", 2),
        (2, 7654321, "K", "Ana", "Paz", "Soto", None, 2),
        (3, 11111111, "1", "Jo", None, "Li", "Mora", 2),
        (4, 22222222, "2", "Eva", None, "Díaz", "Mora", 2),
        (5, 33333333, "3", "Iván", None, "Núñez ", "Mora", 1),
        (6, 44444444, "4", "Sol", None, "Araya", "Mora", 1),
        (7, 55555555, "5", "Tom", None, "Vera", "Mora", 1),
        (8, 66666666, "6", "Rut", None, "Silva", "Mora", 1),
        (9, 77777777, "7", "Max", None, "Mena", "Mora", 9),
    ], CLIENTE)
    d = dt.date
    creditos = spark.createDataFrame([
        (10, 1, 1, d(2025, 3, 1), Decimal(999_999)),
        (20, 2, 1, d(2025, 3, 1), Decimal(600_000)),
        (21, 2, 1, d(2025, 5, 1), Decimal(400_000)),
        (21, 2, 1, d(2025, 5, 1), Decimal(400_000)),  # exact repeat counts once
        (30, 3, 1, d(2025, 12, 31), Decimal(3_000_000)),
        (40, 4, 1, d(2025, 1, 1), Decimal(3_000_001)),
        (50, 5, 1, d(2025, 6, 1), Decimal(3_000_001)),
        (60, 6, 1, d(2025, 6, 1), Decimal(99_999)),
        (70, 7, 1, d(2025, 6, 1), None),
        (80, 8, 1, d(2024, 12, 31), Decimal(500_000)),
        (81, 8, 1, d(2026, 1, 1), Decimal(500_000)),
        (90, 9, 1, d(2025, 6, 1), Decimal(500_000)),
    ], CREDITO)
    return clientes, tipos, creditos


def test_points_boundaries(small):
    clientes, tipos, creditos = small
    out = {r["nro_cliente"]: r for r in
           loyalty.loyalty_points(clientes, tipos, creditos, AS_OF).collect()}
    assert {k: out[k]["monto_pesos_todosuma"] for k in out} == {
        1: 11_700, 2: 15_000, 3: 45_000, 4: 52_500, 5: 36_000, 6: 0, 7: None,
    }
    assert out[2]["monto_solic_creditos"] == Decimal(1_000_000)
    assert out[7]["monto_solic_creditos"] is None
    assert out[1]["run_cliente"] == "  12.345.678-5"
    assert out[2]["run_cliente"] == "   7.654.321-K"
    assert out[1]["nombre_cliente"] == "Luis  Rojas Vega"
    assert out[2]["nombre_cliente"] == "Ana Paz Soto "
    assert out[5]["nombre_cliente"] == "Iván  Núñez  Mora"


def test_points_for_some_runs(small):
    clientes, tipos, creditos = small
    out = loyalty.loyalty_points(clientes, tipos, creditos, AS_OF, runs=[7654321]).collect()
    assert [r["nro_cliente"] for r in out] == [2]


def test_lookup_failures(spark, small):
    clientes, tipos, creditos = small
    twin = spark.createDataFrame([(10, 12345678, "5", "Luis", None, "Rojas", "Vega", 1)],
                                 CLIENTE)
    creditos2 = creditos.unionByName(spark.createDataFrame(
        [(11, 10, 1, dt.date(2025, 2, 2), Decimal(1))], CREDITO))
    out = {r["numrun"]: (r["matches"], r["reason"]) for r in
           loyalty.loyalty_run_lookup_failures(clientes.unionByName(twin), tipos, creditos2,
                                               AS_OF).collect()}
    assert out == {12345678: (2, "several"), 66666666: (0, "none"), 77777777: (0, "none")}


@pytest.mark.parametrize("name", ["loyalty_points", "loyalty_points_history",
                                  "loyalty_run_lookup_failures"])
def test_matches_sql(spark, sf001, name):
    df = getattr(loyalty, f"{name}_query")(spark, sf001)
    assert_same_rows(df, duck(sf001), sql_text("batchrules.plans.bank", name))


def test_odd_rows_match_sql(spark, odd):
    df = loyalty.loyalty_points_query(spark, odd)
    assert_same_rows(df, duck(odd), sql_text("batchrules.plans.bank", "loyalty_points"))


def test_publish_appends(spark, small, scratch_dir):
    from batchrules.sources.schemas import OUTPUT_SCHEMAS
    from batchrules.sources.tables import scan_table

    clientes, tipos, creditos = small
    points = loyalty.loyalty_points(clientes, tipos, creditos, AS_OF)
    target = f"{scratch_dir}/cliente_todosuma"
    loyalty.publish_loyalty_points(points, target)
    loyalty.publish_loyalty_points(points, target)
    stored = scan_table(spark, target, OUTPUT_SCHEMAS["cliente_todosuma"])
    assert stored.count() == 2 * points.count()
