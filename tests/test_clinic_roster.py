"""Community-service roster: golden doctors, peak rules, constraints and SQL checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchrules.functions.rules import CESFAM, HOSPITALS, SAPU
from batchrules.plans.clinic import roster

AS_OF = dt.date(2026, 1, 20)
MEDICO = ("med_run bigint, dv_run string, pnombre string, snombre string, apaterno string, "
          "amaterno string, uni_id int")
ATENCION = "ate_id bigint, pac_run bigint, med_run bigint, esp_id int, fecha_atencion date"


@pytest.fixture()
def golden(spark):
    # Invented doctors, units and visits.
    doctors = [
        (12345678, "5", "Ana", None, "Soto", "Mora", 100),
        (18000111, "2", "Beto", None, "Núñez", "Mora", 300),
        (16222333, "1", "Caro", None, "Li", "Mora", 600),
        (7654321, "K", "Dino", "Paz", "Rojas", "Mora", 200),
        (15111222, "9", "Eva", None, "Vega", "Mora", 200),
        (11111111, "1", "Fito", None, "Araya", "Mora", 300),
        (22222222, "2", "Gabi", None, "Díaz", "Mora", 1100),
        (33333333, "3", "Hans", None, "Mena", "Mora", None),
    ]
    units = [(100, "Ambulatoria"), (200, "Urgencia"), (300, "Paciente Crítico"),
             (600, "Psiquiatría")]
    per_doctor = {12345678: 0, 18000111: 2, 16222333: 1, 7654321: 3, 15111222: 4,
                  11111111: 5, 22222222: 5, 33333333: 1}
    visits, ate = [], 1
    for run, n in per_doctor.items():
        for _ in range(n):
            visits.append((ate, 1, run, 100, dt.date(2025, 6, 1)))
            ate += 1
    visits.append((ate, 1, 12345678, 100, dt.date(2024, 6, 1)))
    visits.append(visits[0])  # exact repeat counts once
    return (spark.createDataFrame(doctors, MEDICO),
            spark.createDataFrame(units, "uni_id int, nombre string"),
            spark.createDataFrame(visits, ATENCION))


def test_golden_roster(golden):
    rows = roster.community_service_roster(*golden, AS_OF).orderBy("id_med_scomun").collect()
    got = [(r["id_med_scomun"], r["run_medico"], r["correo_institucional"][:-len("@medicocktk.cl")],
            r["total_aten_medicas"], r["destinacion"]) for r in rows]
    assert got == [
        (1, " 12.345.678-5", "Amot678", 0, SAPU),
        (2, " 18.000.111-2", "Pañe111", 2, HOSPITALS),
        (3, " 16.222.333-1", "PsL333", 1, CESFAM),
        (4, " 07.654.321-K", "Urja321", 3, SAPU),
        (5, " 15.111.222-9", "Ureg222", 4, HOSPITALS),
    ]
    assert rows[3]["nombre_medico"] == "Dino Paz Rojas Mora"


def test_golden_peak(golden):
    r = roster.peak_visit_count(golden[0], golden[2], AS_OF).first()
    assert (r["peak"], r["en_peak"]) == (5, 2)


def test_no_visits_gives_empty_roster(spark, golden):
    medico, unidad, _ = golden
    none = spark.createDataFrame([], ATENCION)
    assert roster.community_service_roster(medico, unidad, none, AS_OF).count() == 0
    r = roster.peak_visit_count(medico, none, AS_OF).first()
    assert (r["peak"], r["en_peak"]) == (0, 8)


def test_publish_refuses_null_destination(spark, golden, scratch_dir):
    medico, unidad, atencion = golden
    target = f"{scratch_dir}/roster"
    ok = roster.publish_roster(spark, roster.community_service_roster(*golden, AS_OF), target)
    assert ok.published and ok.counts["rows"] == 5
    units = unidad.unionByName(spark.createDataFrame([(1100, "Oncología")], unidad.schema))
    medico2 = medico.unionByName(spark.createDataFrame(
        [(44444444, "4", "Iris", None, "Silva", "Mora", 1100)], MEDICO))
    atencion2 = atencion.unionByName(spark.createDataFrame(
        [(900, 1, 44444444, 100, dt.date(2025, 2, 2))], ATENCION))
    bad = roster.community_service_roster(medico2, units, atencion2, AS_OF)
    refused = roster.publish_roster(spark, bad, target)
    assert not refused.published and "not_null:destinacion" in refused.reason
    from batchrules.sources.schemas import OUTPUT_SCHEMAS
    from batchrules.sources.sinks import read_table
    assert read_table(spark, target, OUTPUT_SCHEMAS["medico_servicio_comunidad"]).count() == 5


def test_rows_that_break_a_rule_are_held_back(spark, golden, scratch_dir):
    from batchrules.sources.schemas import OUTPUT_SCHEMAS
    from batchrules.sources.sinks import current_path

    name = "medico_servicio_comunidad_valid_rows"
    rows = roster.community_service_roster(*golden, AS_OF)
    broken = rows.withColumn("destinacion", F.when(F.col("id_med_scomun") != 2, F.col("destinacion"))) \
        .withColumn("nombre_medico", F.when(F.col("id_med_scomun") == 4, F.repeat(F.lit("x"), F.lit(51)))
                    .otherwise(F.col("nombre_medico")))
    target, held = f"{scratch_dir}/published", f"{scratch_dir}/held_back"
    report = roster.publish_valid_rows(spark, broken, target, held, name)
    assert report.published
    assert [(r[0], r[2]) for r in spark.table(name).orderBy("id_med_scomun").collect()] == [
        (1, " 12.345.678-5"), (2, " 16.222.333-1"), (3, " 15.111.222-9")]
    assert {r["id_med_scomun"]: r["motivo"] for r in spark.read.parquet(current_path(spark, held)).collect()} == {
        2: "not_null:destinacion", 4: "width:nombre_medico"}
    # Nothing left to publish: the table stays.
    nothing = roster.publish_valid_rows(
        spark, rows.withColumn("unidad", F.lit(None).cast("string")), target, held, name)
    assert not nothing.published and spark.table(name).count() == 3
    assert spark.table(name).schema == OUTPUT_SCHEMAS["medico_servicio_comunidad"]
    spark.sql(f"DROP TABLE {name}")


def test_peak_by_year_matches_brute_force(golden):
    medico, unidad, atencion = golden
    rows = {r["anio"]: r.asDict() for r in
            roster.roster_peak_by_year(medico, unidad, atencion).collect()}
    assert rows[2025] == {"anio": 2025, "peak": 5, "en_peak": 2, "roster": 5, "sin_visitas": 1}
    assert rows[2024] == {"anio": 2024, "peak": 1, "en_peak": 1, "roster": 5, "sin_visitas": 7}


NAMES = ["community_service_roster", "roster_constraint_violations",
         "duplicate_institutional_emails", "doctor_visit_counts", "peak_visit_count",
         "doctor_workload_by_unit", "roster_peak_by_year", "community_service_roster_published"]
