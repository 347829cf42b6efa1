"""Clinic jobs over arriving rows, on Structured Streaming.

Each job reads an append-only folder of Parquet files as a stream with a
declared schema, keeps its state in the checkpoint folder, and writes with an
exactly-once sink, so a restart after a stop resumes from the checkpoint
without losing or repeating output.

Repeated rows can arrive arbitrarily far apart, so the deduplication state is
kept without a watermark; with the RocksDB state store (see
``batchrules.session.SCALE_CONF``) it lives on local disk of each executor and
in the checkpoint, not in executor memory.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.functions.columns import in_year
from batchrules.operators.relational import filter_keys, tasks_for
from batchrules.plans.clinic.fines import (
    fine_output,
    late_payments,
    visit_details,
    with_fine_columns,
)
from batchrules.sources.schemas import INPUT_SCHEMAS, OUTPUT_SCHEMAS
from batchrules.sources.sinks import (
    complete_batches,
    conform,
    full_refresh,
    list_batch,
    read_batches,
    read_table,
    write_batch,
)
from batchrules.sources.tables import scan_table


def read_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only stream over the Parquet files at ``source``, typed."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer


# --- deduplicated visit stream ---------------------------------------------------------


def dedupe_visit_stream(visits: DataFrame) -> DataFrame:
    """Each visit id once, however far apart its copies arrive."""
    return visits.dropDuplicates(["ate_id"])


def start_visit_dedup(spark: SparkSession, source: str, output: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append each new visit once to the Parquet table at ``output``."""
    stream = dedupe_visit_stream(read_stream(spark, source, "atencion", max_files_per_trigger))
    writer = stream.writeStream.format("parquet").outputMode("append")
    return _run(writer, checkpoint, available_now).start(output)


# --- running doctor visit counts -----------------------------------------------------------


def running_doctor_visit_counts(visits: DataFrame, as_of: _dt.date) -> DataFrame:
    """Distinct prior-year visits per doctor so far."""
    year_visits = visits.where(in_year("fecha_atencion", as_of.year - 1)).select(
        "ate_id", "med_run")
    return dedupe_visit_stream(year_visits).groupBy("med_run").agg(
        F.count(F.lit(1)).alias("total_aten_medicas"))


def start_doctor_visit_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                              as_of: _dt.date, available_now: bool = True,
                              max_files_per_trigger: int | None = None):
    """Keep the table of per-doctor counts at ``output`` up to date.

    Every micro-batch publishes the whole table, one row per doctor, as its new
    current version (:func:`current_doctor_visit_counts`).  A batch replayed
    after a restart publishes the same totals again, so nothing is counted twice.
    """
    counts = running_doctor_visit_counts(
        read_stream(spark, source, "atencion", max_files_per_trigger), as_of)
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda batch, _: full_refresh(batch, output) and None)
    return _run(writer, checkpoint, available_now).start()


def current_doctor_visit_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts table as of the last completed micro-batch (empty before any)."""
    return read_table(spark, output, OUTPUT_SCHEMAS["atenciones_medico"])


# --- late-payment fines as payments arrive ------------------------------------------------


def fine_stream(payments: DataFrame, visits: DataFrame, as_of: _dt.date) -> DataFrame:
    """Fines of arriving payments, computed with the batch rule.

    Payments are deduplicated on the visit id in the stream's state, then
    joined to ``visits`` (:func:`~batchrules.plans.clinic.fines.visit_details`),
    so each fined visit is emitted once with the same values as the batch job.
    """
    joined = late_payments(payments, as_of.year - 1).join(visits, on="ate_id", how="inner")
    return fine_output(with_fine_columns(joined, F.lit(as_of).cast("date")))


def stored_visits(visits: DataFrame) -> DataFrame:
    """``visits`` checkpointed in the partitions in which a join on ``ate_id`` needs them."""
    spark = visits.sparkSession
    found = visits.checkpoint(eager=True)
    # Only a plan that cannot change while it runs promises its partitions to later joins.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return found.repartition(partitions, "ate_id").checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def start_late_payment_fines(spark: SparkSession, source: str, output: str, checkpoint: str,
                             paciente: DataFrame, atencion: DataFrame,
                             especialidad: DataFrame, as_of: _dt.date,
                             available_now: bool = True,
                             max_files_per_trigger: int | None = None):
    """Append each new fine once to the Parquet table at ``output``.

    The static side (visits with patient and specialty) is built once, dealt by
    visit and checkpointed, so each micro-batch moves only its new payments.
    """
    visits = stored_visits(visit_details(paciente, atencion, especialidad))
    payments = read_stream(spark, source, "pago_atencion", max_files_per_trigger)
    fines = fine_stream(payments, visits, as_of)
    writer = fines.writeStream.format("parquet").outputMode("append")
    return _run(writer, checkpoint, available_now).start(output)


# --- visits and payments matched as both arrive -------------------------------------------


def _add_matches(batch: DataFrame, number: int, output: str, checkpoint: str) -> None:
    """Add the visit ids that are new in a micro-batch, or have found their partner in it, to ``output``."""
    spark, schema = batch.sparkSession, OUTPUT_SCHEMAS["cruce_atencion_pago"]
    done = complete_batches(spark, checkpoint)
    if number in done:
        return
    arrived, first, last = batch.agg(F.count(F.lit(1)), F.min("ate_id"), F.max("ate_id")).first()
    known = read_batches(spark, list(done.values()), schema).where(F.col("ate_id").between(first, last))
    if done:
        known = filter_keys(known, batch, "ate_id")
        batch = batch.unionByName(known)
    tasks = tasks_for(arrived, spark)

    def side(name: str, missing: str, *columns: str) -> DataFrame:
        rows = batch.where(F.col("estado") != missing).select("ate_id", *columns, F.lit(True).alias(name))
        return dedupe_visit_stream(rows.repartition(tasks, "ate_id"))

    found = side("_visit", "sin_atencion", "pac_run", "fecha_atencion").join(
        side("_payment", "sin_pago", "fecha_venc_pago", "fecha_pago"), on="ate_id", how="full").withColumn(
        "estado", F.when(F.col("_visit").isNull(), "sin_atencion").when(F.col("_payment").isNull(), "sin_pago")
        .otherwise("ambos"))
    if done:
        found = found.join(known.select("ate_id", "estado"), on=["ate_id", "estado"], how="left_anti")
    list_batch(spark, checkpoint, number, write_batch(conform(found, schema), output, number))


def start_visit_payment_match(spark: SparkSession, visits_source: str, payments_source: str, output: str,
                              checkpoint: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None):
    """Append each visit with its payment row to ``output`` once both have arrived.

    Either may come first, and any time may pass between them: a row without a
    partner is appended, too, and looked up when the partner comes.  A
    micro-batch is joined as a whole and reads only earlier rows in its range of
    visit ids, so no row costs a state lookup of its own.  Repeated rows count
    once.  Rows without an ``ate_id`` are left out.
    """
    schema = OUTPUT_SCHEMAS["cruce_atencion_pago"]
    visits = read_stream(spark, visits_source, "atencion", max_files_per_trigger).withColumn("estado", F.lit("sin_pago"))
    payments = read_stream(spark, payments_source, "pago_atencion", max_files_per_trigger) \
        .withColumn("estado", F.lit("sin_atencion"))
    both = conform(visits, schema).unionByName(conform(payments, schema)).where("ate_id is not null")
    writer = both.writeStream.foreachBatch(
        lambda batch, number: _add_matches(batch, number, output, f"{checkpoint.rstrip('/')}/cruces"))
    return _run(writer, checkpoint, available_now).start()


def matched_and_waiting(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """One row per visit id met so far: matched (``ambos``) or still without a partner."""
    folders = list(complete_batches(spark, f"{checkpoint.rstrip('/')}/cruces").values())
    rows = read_batches(spark, folders, OUTPUT_SCHEMAS["cruce_atencion_pago"])
    if len(folders) < 2:
        return rows
    # Those that waited in one batch may have found their partner in a later one.
    matched, waiting = rows.where("estado = 'ambos'"), rows.where("estado <> 'ambos'")
    met = filter_keys(matched.select("ate_id"), waiting, "ate_id")
    return matched.unionByName(waiting.join(met, on="ate_id", how="left_anti"))


def read_output(spark: SparkSession, output: str, table: str | None = None) -> DataFrame:
    """The rows a stream wrote to ``output`` (typed when ``table`` is given)."""
    if table is None:
        return spark.read.parquet(output)
    return scan_table(spark, output, INPUT_SCHEMAS[table])
