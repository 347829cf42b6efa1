"""All five jobs in one run, each written with the load rules of its table."""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from batchrules.plans.bank import deferral, loyalty
from batchrules.plans.clinic import fines, roster
from batchrules.plans.hr import credentials
from batchrules.sources.schemas import OUTPUT_SCHEMAS
from batchrules.sources.sinks import read_table
from batchrules.sources.tables import TableSet, scan_table


def run_all_jobs(spark: SparkSession, t: TableSet, requests: DataFrame, as_of: _dt.date,
                 target: str) -> DataFrame:
    """Run every job into its table below ``target`` and report on each.

    One row per result table: rows produced, whether they were published, and
    rows that a reader finds afterwards.  ``requests`` are the deferral
    requests.  A refused load leaves its table as it was and stops no other.
    """
    def count(df: DataFrame) -> tuple[DataFrame, Observation]:
        seen = Observation()
        return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen

    points, awarded = count(loyalty.loyalty_points(
        t.cliente, t.code_table("tipo_cliente"), t.credito_cliente, as_of))
    name = "cliente_todosuma"
    loyalty.publish_loyalty_points(points, f"{target}/{name}")
    report = [(name, awarded.get["rows"], True,
               scan_table(spark, f"{target}/{name}", OUTPUT_SCHEMAS[name]).count())]

    deferred = deferral.defer_installments(
        t.cuota_credito_cliente, t.credito_cliente, t.cliente, requests, as_of)
    instalments, written = count(deferred.instalments)
    deferral.write_deferral(replace(deferred, instalments=instalments), f"{target}/deferral")
    name = "cuota_credito_cliente"
    report.append((name, written.get["rows"], True,
                   read_table(spark, f"{target}/deferral/{name}", OUTPUT_SCHEMAS[name]).count()))

    loads = {
        "usuario_clave": lambda path: credentials.publish_employee_credentials(
            spark, t.empleado, t.code_table("estado_civil"), as_of, path),
        "pago_moroso": lambda path: fines.publish_late_payment_fines(
            spark, fines.late_payment_fines(t.paciente, t.atencion, t.pago_atencion,
                                            t.code_table("especialidad"), as_of), path),
        "medico_servicio_comunidad": lambda path: roster.publish_roster(
            spark, roster.community_service_roster(t.medico, t.code_table("unidad"),
                                                   t.atencion, as_of), path),
    }
    for name, load in loads.items():
        done = load(f"{target}/{name}")
        report.append((name, done.counts["rows"], done.published,
                       read_table(spark, f"{target}/{name}", OUTPUT_SCHEMAS[name]).count()))
    return spark.createDataFrame(
        report, "tabla string, generadas bigint, publicado boolean, legibles bigint")
