"""Queries that run the clinic streaming jobs over a folder of tables.

Each query streams its tables of the folder from start to end (``availableNow``)
into a fresh output and checkpoint under the shared checkpoint folder, waits
for the stream to finish, and returns the output table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchrules.plans import PROCESS_DATE
from batchrules.session import new_work_path
from batchrules.sources.schemas import OUTPUT_SCHEMAS
from batchrules.sources.tables import table_glob, tables
from batchrules.streaming import clinic as streaming


def visit_dedup_stream_query(spark: SparkSession, path: str) -> DataFrame:
    work = new_work_path(spark, "visit_dedup_stream")
    q = streaming.start_visit_dedup(spark, table_glob(path, "atencion"), f"{work}/out",
                                    f"{work}/checkpoint")
    q.awaitTermination()
    return streaming.read_output(spark, f"{work}/out", "atencion")


def visit_payment_match_stream_query(spark: SparkSession, path: str) -> DataFrame:
    """Visits with their payment rows, and what stays without a partner after both streams."""
    work = new_work_path(spark, "visit_payment_match_stream")
    q = streaming.start_visit_payment_match(spark, table_glob(path, "atencion"), table_glob(path, "pago_atencion"),
                                            f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return streaming.matched_and_waiting(spark, f"{work}/out", f"{work}/checkpoint")


def doctor_visit_counts_stream_query(spark: SparkSession, path: str,
                                     as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    work = new_work_path(spark, "doctor_visit_counts_stream")
    q = streaming.start_doctor_visit_counts(spark, table_glob(path, "atencion"),
                                            f"{work}/out", f"{work}/checkpoint", as_of)
    q.awaitTermination()
    return streaming.current_doctor_visit_counts(spark, f"{work}/out")


def late_payment_fines_stream_query(spark: SparkSession, path: str,
                                    as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    work = new_work_path(spark, "late_payment_fines_stream")
    q = streaming.start_late_payment_fines(
        spark, table_glob(path, "pago_atencion"), f"{work}/out", f"{work}/checkpoint",
        t.paciente, t.atencion, t.code_table("especialidad"), as_of)
    q.awaitTermination()
    # the pago_moroso columns without the position, read with their declared
    # types so a stream that produced no fines still gives a typed empty table
    schema = StructType([f for f in OUTPUT_SCHEMAS["pago_moroso"].fields
                         if f.name != "posicion"])
    return spark.read.schema(schema).parquet(f"{work}/out")
