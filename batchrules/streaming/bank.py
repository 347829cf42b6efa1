"""Alerts for loan instalments that pass their due date unpaid, raised while events arrive.

The stream carries three kinds of events, each with its day:

* ``cuota``: an instalment is announced, with its due date and value;
* ``pago``: a payment for an instalment, before or after the instalment itself;
* ``fin_dia``: the day is over.  It moves time on when nothing else arrives.

What counts is the day an event is dated, so the order of arrival within the
permitted delay makes no difference, and repeated events change nothing.

Every micro-batch merges its events with the instalments still followed, in one
grouping by instalment, and stores those that stay open for the next one beside
the stream's checkpoint.  So all due dates that have passed are found in the same
step, whether anything arrived for the instalment or not.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.operators.relational import tasks_for
from batchrules.sources.schemas import INSTALMENT_EVENTS, OUTPUT_SCHEMAS
from batchrules.sources.sinks import append_batch, complete_batches, conform, list_batch, read_batches, write_batch
from batchrules.streaming.clinic import _run

# Events may arrive until one day after the next day has begun.
MAX_DELAY = _dt.timedelta(days=1)

KEY = ["nro_solic_credito", "nro_cuota"]


def follow_instalments(events: DataFrame, followed: DataFrame, before: _dt.date | None, latest: _dt.date,
                       max_delay: _dt.timedelta = MAX_DELAY) -> DataFrame:
    """The instalments of ``followed`` and of new ``events``, after the day ``latest`` has come.

    ``avisa`` marks those whose alert is raised now, ``cierra`` those whose alert
    is closed now, and ``abierta`` those to be followed further.  An alert is
    raised if no payment dated up to the due date has arrived by the end of
    ``max_delay``; events older than that when they arrive (``before`` is the last
    day known until then) are ignored.
    """
    if before is not None:
        events = events.where(F.col("momento") > F.lit(before - max_delay))
    announced, paid = F.col("evento") == "cuota", F.col("evento") == "pago"
    arrived = events.where((announced | paid) & F.col("nro_solic_credito").isNotNull()).select(
        *KEY, F.when(announced, F.col("dia")).alias("anunciada"), F.when(announced, F.col("fecha_venc_cuota")).alias("vence"),
        F.when(announced, F.col("valor_cuota")).alias("valor"), F.when(paid, F.col("dia")).alias("pagada"),
        F.col("dia").alias("visto"), F.lit(False).alias("alertada"), F.lit(False).alias("cerrada"))
    known = followed.select(*arrived.columns)
    state = arrived.unionByName(known).groupBy(*KEY).agg(
        F.max("anunciada").alias("anunciada"), *[F.max_by(c, "anunciada").alias(c) for c in ("vence", "valor")],
        F.min("pagada").alias("pagada"), *[F.max(c).alias(c) for c in ("visto", "alertada", "cerrada")])

    def over(day: str):
        return F.coalesce(F.col(day) < F.lit(latest - max_delay), F.lit(False))

    in_time = F.coalesce(F.col("pagada") <= F.col("vence"), F.lit(False))
    raised = over("vence") & ~in_time & ~F.col("alertada")
    closed = (F.col("alertada") | raised) & F.col("pagada").isNotNull() & ~F.col("cerrada")
    # A settled instalment is remembered as long as copies of its events may come.
    settled = over("vence") & F.col("pagada").isNotNull() & over("visto")
    return conform(state.withColumns({
        "avisa": raised, "cierra": closed, "abierta": ~settled, "alertada": F.col("alertada") | raised,
        "cerrada": F.col("cerrada") | closed}), OUTPUT_SCHEMAS["cuotas_seguidas"])


def _add_batch(batch: DataFrame, number: int, output: str, store: str) -> None:
    """Book one micro-batch: the followed instalments in ``store``, alerts and closings in ``output``.

    A batch that is repeated after a stop starts from the same stored instalments
    and adds nothing twice.
    """
    spark = batch.sparkSession
    stored = complete_batches(spark, store)
    if number in stored:
        return
    last = [stored[max(stored)]] if stored else []
    followed = read_batches(spark, last, OUTPUT_SCHEMAS["cuotas_seguidas"]).where("abierta")
    before = followed.where("nro_solic_credito is null").agg(F.max("visto")).first()[0]
    arrived, newest = batch.agg(F.count(F.lit(1)), F.max("momento")).first()
    latest = max(filter(None, (before, newest)), default=None)
    if latest is None:
        return
    instalments = followed.where("nro_solic_credito is not null")
    tasks = tasks_for(arrived + instalments.count(), spark)
    now = follow_instalments(batch.repartition(tasks, *KEY), instalments.repartition(tasks, *KEY), before, latest)
    clock = conform(spark.range(1).select(F.lit(latest).alias("visto"), F.lit(True).alias("abierta")),
                    OUTPUT_SCHEMAS["cuotas_seguidas"])
    folder = write_batch(now.where("abierta or avisa or cierra").unionByName(clock), store, number)
    if number not in complete_batches(spark, output):
        changed = read_batches(spark, [folder], OUTPUT_SCHEMAS["cuotas_seguidas"]).where("avisa or cierra")
        closings = F.filter(F.array(F.when(F.col("avisa"), F.lit(0)), F.when(F.col("cierra"), F.lit(1))), F.isnotnull)
        append_batch(changed.select("*", F.explode(closings).alias("_closing")).select(
            *KEY, F.col("valor").alias("valor_cuota"), F.date_add("vence", 1).alias("fecha_alerta"),
            F.when(F.col("_closing") == 1, F.col("pagada")).alias("fecha_cierre")), output, number)
    list_batch(spark, store, number, folder)


def start_arrears_alerts(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Append a row to the table at ``output`` when an alert is raised and one when it is closed.

    Events arrive at ``source``.  Those without a day, and instalments without a
    due date, count as not sent.
    """
    reader = spark.readStream.schema(INSTALMENT_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source).where("dia is not null and (evento != 'cuota' or fecha_venc_cuota is not null)") \
        .withColumn("momento", F.date_add("dia", (F.col("evento") == "fin_dia").cast("int")))
    writer = events.writeStream.foreachBatch(
        lambda batch, number: _add_batch(batch, number, output, f"{checkpoint.rstrip('/')}/cuotas"))
    return _run(writer, checkpoint, available_now).start()


def current_alerts(spark: SparkSession, output: str) -> DataFrame:
    """One row per alert raised so far; ``fecha_cierre`` is NULL while it is open."""
    changes = read_batches(spark, list(complete_batches(spark, output).values()), OUTPUT_SCHEMAS["alertas_mora"])
    return changes.repartition(tasks_for(changes.count(), spark), *KEY).groupBy(*KEY).agg(
        *[F.max(c).alias(c) for c in ("valor_cuota", "fecha_alerta", "fecha_cierre")])
