"""Late-payment fines: golden cases from the rule, SQL comparison, publishing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from batchrules.plans.clinic import fines

AS_OF = dt.date(2026, 1, 20)
PACIENTE = ("pac_run bigint, dv_run string, pnombre string, snombre string, apaterno string, "
            "amaterno string, fecha_nacimiento date")
ATENCION = "ate_id bigint, pac_run bigint, med_run bigint, esp_id int, fecha_atencion date"
PAGO = "ate_id bigint, fecha_venc_pago timestamp_ntz, fecha_pago timestamp_ntz"


@pytest.fixture()
def golden(spark):
    # Invented patients, visits and payments covering every age band and rate.
    d, ts = dt.date, dt.datetime
    patients = [
        (1, "1", "Ana", None, "Soto", "Mora", d(1961, 1, 21)),   # 64
        (2, "2", "Bea", None, "Soto", "Mora", d(1961, 1, 20)),   # 65
        (3, "3", "Cata", None, "Li", "Mora", d(1955, 1, 20)),    # 71
        (4, "4", "Dani", None, "Vega", "Mora", d(1950, 1, 20)),  # 76
        (5, "5", "Eli", None, "Rojas", "Mora", d(1945, 1, 20)),  # 81
        (6, "6", "Fer", None, "Díaz", "Mora", d(1940, 1, 20)),   # 86
        (7, "7", "Gus", None, "Núñez", "Mora", d(1905, 1, 20)),  # 121
        (8, "K", "Hugo", "Paz", "Araya", None, d(1990, 1, 1)),   # 36
        (9, "9", "Ivo", None, "Mena", "Mora", None),
    ]
    due = ts(2025, 3, 1)
    visits, pays = [], []
    cases = [  # (ate_id, patient, esp_id, lateness)
        (101, 1, 100, dt.timedelta(days=10)),
        (102, 2, 100, dt.timedelta(days=10)),
        (103, 3, 200, dt.timedelta(days=3)),
        (104, 4, 700, dt.timedelta(days=1)),
        (105, 5, 1100, dt.timedelta(days=5)),
        (106, 6, 1800, dt.timedelta(days=2)),
        (107, 7, 400, dt.timedelta(days=1)),
        (108, 8, 800, dt.timedelta(days=1)),
        (109, 8, 900, dt.timedelta(hours=36)),
        (111, 9, 100, dt.timedelta(days=1)),
    ]
    for ate, pac, esp, late in cases:
        visits.append((ate, pac, 1, esp, d(2025, 1, 30)))
        pays.append((ate, due, due + late))
    visits.append((110, 8, 1, 500, d(2024, 11, 30)))
    pays.append((110, ts(2024, 12, 30), ts(2025, 1, 2)))
    # no fine: paid in 2026, paid exactly when due, unpaid
    for ate, paid in [(120, ts(2026, 1, 5)), (121, due), (122, None)]:
        visits.append((ate, 1, 1, 100, d(2025, 1, 30)))
        pays.append((ate, due, paid))
    pays.append(pays[0])  # an exact repeated payment row counts once
    return (spark.createDataFrame(patients, PACIENTE), spark.createDataFrame(visits, ATENCION),
            spark.createDataFrame(pays, PAGO),
            spark.createDataFrame([(e, f"Esp {e}") for e in range(100, 1900, 100)],
                                  "esp_id int, nombre string"))


def test_golden_fines(golden):
    out = {r["ate_id"]: r for r in fines.late_payment_fines(*golden, AS_OF).collect()}
    amounts = {k: out[k]["monto_multa"] for k in out}
    assert amounts == {
        101: Decimal("12000.00"), 102: Decimal("11760.00"), 103: Decimal("3705.00"),
        104: Decimal("1012.00"), 105: Decimal("9000.00"), 106: Decimal("3680.00"),
        107: None, 108: None, 109: Decimal("2550.00"), 110: Decimal("5700.00"), 111: None,
    }
    assert out[109]["dias_morosidad"] == Decimal("1.50000")
    assert out[108]["pac_nombre"] == "Hugo Paz Araya "
    assert sorted(r["posicion"] for r in out.values()) == list(range(1, 12))
    assert out[110]["posicion"] == 1


def test_golden_reasons(golden):
    got = {(r["ate_id"], r["motivo"]) for r in fines.null_fine_reasons(*golden, AS_OF).collect()}
    assert got == {(107, "edad_fuera_de_rango"), (108, "sin_tarifa"), (111, "sin_nacimiento")}


def test_fractional_days_are_exact(spark):
    # one second late at the top rate: 2300 / 86400 = 0.0266.. -> 0.03
    d, ts = dt.date, dt.datetime
    pac = spark.createDataFrame([(1, "1", "A", None, "B", "C", d(1990, 1, 1))], PACIENTE)
    vis = spark.createDataFrame([(1, 1, 1, 1800, d(2025, 1, 1))], ATENCION)
    pay = spark.createDataFrame([(1, ts(2025, 5, 1), ts(2025, 5, 1, 0, 0, 1))], PAGO)
    esp = spark.createDataFrame([(1800, "x")], "esp_id int, nombre string")
    r = fines.late_payment_fines(pac, vis, pay, esp, AS_OF).first()
    assert r["monto_multa"] == Decimal("0.03")
    assert r["dias_morosidad"] == Decimal("0.00001")


NAMES = ["late_payment_fines", "fines_audit_report", "patient_fine_lists",
         "patient_fine_totals", "top_fined_patients", "fines_by_specialty_month",
         "fines_by_age_band", "late_payment_fines_by_year", "null_fine_reasons"]


def test_publish_only_when_rows(spark, golden, scratch_dir):
    from batchrules.sources.schemas import OUTPUT_SCHEMAS
    from batchrules.sources.sinks import read_table

    target = f"{scratch_dir}/pago_moroso"
    rows = fines.late_payment_fines(*golden, AS_OF)
    first = fines.publish_late_payment_fines(spark, rows, target)
    assert first.published and first.counts["rows"] == 11
    empty = fines.late_payment_fines(*golden, dt.date(2031, 1, 20))
    second = fines.publish_late_payment_fines(spark, empty, target)
    assert not second.published
    assert read_table(spark, target, OUTPUT_SCHEMAS["pago_moroso"]).count() == 11
