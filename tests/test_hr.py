"""Employee credentials and staff reports: golden rows, reconciled load, SQL checks."""

from __future__ import annotations

import datetime as dt

import pytest
from batchrules.plans.hr import credentials, staff

AS_OF = dt.date(2026, 1, 20)
EMPLEADO = ("id_emp bigint, numrun_emp bigint, dvrun_emp string, pnombre_emp string, "
            "snombre_emp string, appaterno_emp string, apmaterno_emp string, fecha_nac date, "
            "fecha_contrato date, sueldo_base bigint, id_estado_civil int")
STATUSES = [(10, "Casado"), (20, "Divorciado"), (30, "Soltero"), (40, "Viudo"),
            (50, "Separado"), (60, "Unión civil")]


@pytest.fixture()
def golden(spark):
    # Invented employees; the expected credentials were derived from the rules.
    d = dt.date
    rows = [
        (100, 12345678, "5", "Camila", None, "Soto", "Mora", d(1980, 3, 10), d(2016, 1, 20),
         850000, 10),
        (110, 7654321, "K", "Jo", None, "Rojas", "Mora", d(1995, 12, 31), d(2016, 1, 21),
         500001, 30),
        (120, 18000111, "2", "Andrés", None, "Núñez", "Mora", d(1970, 7, 1), d(2025, 6, 1),
         432107, 40),
        (130, 15111222, "9", "Luis", None, "Vega", "Mora", d(1988, 1, 1), d(2000, 1, 1),
         700010, 50),
        (140, 16222333, "1", "Ana", "Paz", "Li", "Mora", d(1990, 6, 15), None, 600000, 40),
    ]
    return (spark.createDataFrame(rows, EMPLEADO),
            spark.createDataFrame(STATUSES, "id_estado_civil int, nombre_estado_civil string"))


def test_golden_credentials(golden):
    got = {r["id_emp"]: (r["nombre_usuario"], r["clave_usuario"]) for r in
           credentials.employee_credentials(*golden, AS_OF).collect()}
    assert got == {
        100: ("cCam6*0510", "31982999so10012026"),
        110: ("sJo2*1K9X", "51997000rs11012026"),
        120: ("vAnd6*720X", "01972106ñe12012026"),
        130: ("sLui4*0926", "11990009a13012026"),
        140: ("vAna3*01", "21992999l14012026"),
    }


def test_audit_lines_have_no_password(golden):
    lines = credentials.credentials_audit_report(*golden, AS_OF).collect()
    assert len(lines) == 20
    assert {r["etiqueta"] for r in lines} == {"NOMBRE EMPLEADO", "ID EMPLEADO",
                                               "NOMBRE USUARIO", "FECHA ACTUAL"}
    assert not any("31982999so10012026" in (r["valor"] or "") for r in lines)
    assert {r["valor"] for r in lines if r["id_emp"] == 140} >= {"Ana Paz Li Mora", "140",
                                                                 "2026-01-20"}


def test_reconciled_load(spark, golden, scratch_dir):
    from batchrules.sources.schemas import OUTPUT_SCHEMAS
    from batchrules.sources.sinks import read_table

    empleado, estado = golden
    target = f"{scratch_dir}/usuario_clave"
    ok = credentials.publish_employee_credentials(spark, empleado, estado, AS_OF, target)
    assert ok.published and ok.counts["source"] == ok.counts["rows"] == 5
    assert ok.counts["stored"] == 5
    stray = spark.createDataFrame(
        [(150, 11111111, "1", "Eva", None, "Díaz", "Mora", dt.date(1990, 1, 1), None, 400000, 90)],
        EMPLEADO)
    refused = credentials.publish_employee_credentials(
        spark, empleado.unionByName(stray), estado, AS_OF, target)
    assert not refused.published
    assert refused.counts["source"] == 6 and refused.counts["rows"] == 5
    assert read_table(spark, target, OUTPUT_SCHEMAS["usuario_clave"]).count() == 5
    row = credentials.reconciliation_row(spark, refused).first()
    assert (row["empleados"], row["generadas"], row["almacenadas"], row["publicado"]) == \
        (6, 5, 5, False)


def test_load_without_marital_statuses_is_refused_with_a_report(spark, golden, scratch_dir):
    empleado, estado = golden
    report = credentials.publish_employee_credentials(
        spark, empleado, estado.limit(0), AS_OF, f"{scratch_dir}/usuario_clave")
    assert tuple(credentials.reconciliation_row(spark, report).first()) == (5, 0, 0, False)


def test_id_gaps(spark):
    ids = spark.createDataFrame([(i,) for i in (100, 110, 130, 135, 140)], "id_emp bigint")
    got = {(r["id_emp"], r["motivo"]) for r in staff.employee_id_gaps(spark, ids).collect()}
    assert got == {(120, "missing"), (135, "off_walk")}
