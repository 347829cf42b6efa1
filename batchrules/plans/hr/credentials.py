"""Employee credentials: full name, username and initial password per employee.

Plan: the marital-status catalogue is broadcast after a size check and every
credential is one projection over the employee scan, so the job has no
shuffle at all.  The load into ``usuario_clave`` is written as a new version
and published only when the employee count, the produced count and the stored
count agree; Parquet answers the employee count from its footers.

The initial password is derived from personal data.  It is a first password
to be changed at first login, not a secret: it is never printed, logged or
included in the audit lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.functions.rules import full_name, initial_password, username
from batchrules.operators.audit import audit_report
from batchrules.operators.relational import shared_values
from batchrules.plans import PROCESS_DATE
from batchrules.session import new_work_path
from batchrules.sources.schemas import OUTPUT_SCHEMAS
from batchrules.sources.sinks import LoadReport, publish_if_reconciled
from batchrules.sources.tables import tables


def employee_credentials(empleado: DataFrame, estado_civil: DataFrame, as_of: _dt.date
                         ) -> DataFrame:
    """One row per employee whose marital status is known."""
    joined = empleado.join(estado_civil, on="id_estado_civil", how="inner")
    return joined.select(
        F.col("id_emp").cast("long"), F.col("numrun_emp").cast("long"), "dvrun_emp",
        full_name("pnombre_emp", "snombre_emp", "appaterno_emp", "apmaterno_emp")
        .alias("nombre_empleado"),
        username("nombre_estado_civil", "pnombre_emp", "sueldo_base", "dvrun_emp",
                 "fecha_contrato", as_of).alias("nombre_usuario"),
        initial_password("numrun_emp", "fecha_nac", "sueldo_base", "id_estado_civil",
                         "appaterno_emp", "id_emp", as_of).alias("clave_usuario"),
    )


def publish_employee_credentials(spark: SparkSession, empleado: DataFrame,
                                 estado_civil: DataFrame, as_of: _dt.date, target: str
                                 ) -> LoadReport:
    """Reload ``usuario_clave`` at ``target`` only if every employee got credentials.

    The report's counts are ``source`` (employees), ``rows`` (credentials
    produced) and ``stored`` (rows written).  When they do not agree the
    previous table stays as it was.
    """
    return publish_if_reconciled(spark, employee_credentials(empleado, estado_civil, as_of),
                                 target, OUTPUT_SCHEMAS["usuario_clave"], empleado.count())


def reconciliation_row(spark: SparkSession, report: LoadReport) -> DataFrame:
    """The three counts of a credentials load and whether it was published."""
    c = report.counts
    return spark.createDataFrame(
        [(c["source"], c["rows"], c["stored"], report.published)],
        "empleados bigint, generadas bigint, almacenadas bigint, publicado boolean",
    )


def credentials_audit_report(empleado: DataFrame, estado_civil: DataFrame, as_of: _dt.date
                             ) -> DataFrame:
    """Four labelled lines per employee; the password is not among them."""
    creds = employee_credentials(empleado, estado_civil, as_of).drop("clave_usuario")
    return audit_report(creds, "id_emp", {
        "NOMBRE EMPLEADO": "nombre_empleado",
        "ID EMPLEADO": F.col("id_emp").cast("string"),
        "NOMBRE USUARIO": "nombre_usuario",
        "FECHA ACTUAL": F.lit(as_of.isoformat()),
    })


def duplicate_usernames(empleado: DataFrame, estado_civil: DataFrame, as_of: _dt.date
                        ) -> DataFrame:
    """Generated usernames held by several employees, with their ids ascending."""
    creds = employee_credentials(empleado, estado_civil, as_of)
    return shared_values(creds, "nombre_usuario", "id_emp", "empleados", "ids")


# --- queries over a folder of tables ----------------------------------------------


def employee_credentials_query(spark: SparkSession, path: str,
                               as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return employee_credentials(t.empleado, t.code_table("estado_civil"), as_of)


def credentials_reconciliation_query(spark: SparkSession, path: str,
                                     as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    """Run the checked credentials load into a fresh table under the shared folder
    and report its counts."""
    t = tables(spark, path)
    target = new_work_path(spark, "usuario_clave")
    report = publish_employee_credentials(spark, t.empleado, t.code_table("estado_civil"),
                                          as_of, target)
    return reconciliation_row(spark, report)


def credentials_audit_report_query(spark: SparkSession, path: str,
                                   as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return credentials_audit_report(t.empleado, t.code_table("estado_civil"), as_of)


def duplicate_usernames_query(spark: SparkSession, path: str,
                              as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return duplicate_usernames(t.empleado, t.code_table("estado_civil"), as_of)
