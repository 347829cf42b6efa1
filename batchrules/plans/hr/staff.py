"""Staff reports: employee id gaps, tenure bands and salaries by marital status."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.functions.columns import whole_years
from batchrules.operators.relational import key_sequence_gaps
from batchrules.plans import PROCESS_DATE
from batchrules.sources.tables import tables

# Step between consecutive employee ids that the id walk expects.
EMPLOYEE_ID_STEP = 10


def employee_id_gaps(spark: SparkSession, empleado: DataFrame,
                     step: int = EMPLOYEE_ID_STEP) -> DataFrame:
    """Walk ids missing from the table and table ids off the walk.

    The walk starts at the smallest id and takes as many steps as there are
    employees, as a key walk over ``first, first + 10, ...`` would.
    """
    return key_sequence_gaps(spark, empleado, "id_emp", step)


def employee_tenure_bands(empleado: DataFrame, as_of: _dt.date) -> DataFrame:
    """Employees per completed years of service (NULL when the hire date is unknown)."""
    anios = whole_years("fecha_contrato", as_of)
    return empleado.groupBy(anios.alias("anios")).agg(
        F.count(F.lit(1)).alias("empleados")
    ).select(F.col("anios").cast("int"), "empleados",
             (F.col("anios") < 10).alias("menor_10"))


def salary_by_marital_status(empleado: DataFrame, estado_civil: DataFrame) -> DataFrame:
    """Salary count, total, extremes and mean per marital status."""
    per_status = empleado.groupBy("id_estado_civil").agg(
        F.count(F.lit(1)).alias("empleados"),
        F.sum("sueldo_base").cast("long").alias("sueldo_total"),
        F.min("sueldo_base").cast("long").alias("sueldo_min"),
        F.max("sueldo_base").cast("long").alias("sueldo_max"),
    )
    return per_status.join(estado_civil, on="id_estado_civil", how="left").select(
        F.col("id_estado_civil").cast("int"), "nombre_estado_civil", "empleados",
        "sueldo_total", "sueldo_min", "sueldo_max",
        (F.col("sueldo_total").cast("double") / F.col("empleados")).alias("sueldo_promedio"),
    )


# --- queries over a folder of tables ----------------------------------------------


def employee_id_gaps_query(spark: SparkSession, path: str) -> DataFrame:
    return employee_id_gaps(spark, tables(spark, path).empleado)


def employee_tenure_bands_query(spark: SparkSession, path: str,
                                as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    return employee_tenure_bands(tables(spark, path).empleado, as_of)


def salary_by_marital_status_query(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return salary_by_marital_status(t.empleado, t.code_table("estado_civil"))
