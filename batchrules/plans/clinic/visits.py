"""Visit reports, the deduplicated visit table and visit quarantine.

Visits are the largest table.  Every report here aggregates them with
combinable aggregates (counts, exact distinct counts planned as two-level
aggregates, HyperLogLog sketches for the estimates), so a doctor holding a
large share of the visits never concentrates in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchrules.functions.columns import month_start, whole_years
from batchrules.functions.decisions import Band, classify_bands
from batchrules.operators.relational import hot_keys, skew_split_join
from batchrules.plans import PROCESS_DATE
from batchrules.plans.clinic.fines import distinct_visits
from batchrules.sources.sinks import full_refresh
from batchrules.sources.tables import tables

# Relative standard error asked of the HyperLogLog estimates.  The allowed
# error is 5% with 95% of groups within 10%; 3% meets that with margin and
# keeps each group's sketch near 1.6 KB (2% would double it), which matters
# with hundreds of millions of groups.
DISTINCT_ESTIMATE_RSD = 0.03


def dedupe_visits(atencion: DataFrame) -> DataFrame:
    """The visit table with exact repeated rows removed, all columns as stored."""
    return distinct_visits(atencion)


def write_clean_visits(atencion: DataFrame, target: str) -> None:
    """Publish the deduplicated visits as a new version of the table at ``target``."""
    full_refresh(dedupe_visits(atencion), target)


def monthly_visit_counts_by_unit(atencion: DataFrame, medico: DataFrame) -> DataFrame:
    """Visits and distinct patients per doctor unit (NULL if unknown) and month."""
    visits = distinct_visits(atencion).select("ate_id", "pac_run", "med_run",
                                              month_start("fecha_atencion").alias("mes"))
    units = medico.select("med_run", "uni_id")
    # one doctor can hold a large share of the visits: split such keys off,
    # found with a cheap count over the raw visit rows
    hot = hot_keys(atencion, "med_run")
    joined = skew_split_join(visits, units, "med_run", hot, how="left")
    return joined.groupBy("uni_id", "mes").agg(
        F.count(F.lit(1)).alias("visitas"),
        F.count_distinct("pac_run").alias("pacientes"),
    ).select(F.col("uni_id").cast("int"), "mes", "visitas", "pacientes")


def distinct_patients_per_doctor(atencion: DataFrame) -> DataFrame:
    """Exact distinct visits and patients of every doctor in the visit history."""
    visits = distinct_visits(atencion)
    return visits.groupBy("med_run").agg(
        F.count(F.lit(1)).alias("visitas"),
        F.count_distinct("pac_run").alias("pacientes"),
    ).select(F.col("med_run").cast("long"), "visitas", "pacientes")


def approx_distinct_patients_per_doctor(atencion: DataFrame,
                                        rsd: float = DISTINCT_ESTIMATE_RSD) -> DataFrame:
    """Exact visits and a HyperLogLog estimate of distinct patients per doctor."""
    visits = distinct_visits(atencion)
    return visits.groupBy("med_run").agg(
        F.count(F.lit(1)).alias("visitas"),
        F.greatest(F.approx_count_distinct("pac_run", rsd), F.lit(1)).cast("long")
        .alias("pacientes_aprox"),
    ).select(F.col("med_run").cast("long"), "visitas", "pacientes_aprox")


def specialty_visit_trend(atencion: DataFrame, especialidad: DataFrame) -> DataFrame:
    """Monthly visits per specialty against the same month a year earlier."""
    monthly = distinct_visits(atencion).groupBy(
        "esp_id", month_start("fecha_atencion").alias("mes")
    ).agg(F.count(F.lit(1)).alias("visitas"))
    prior = monthly.select(
        F.col("esp_id").alias("_esp"),
        F.add_months(F.col("mes"), 12).alias("_mes"),
        F.col("visitas").alias("visitas_anio_previo"),
    )
    joined = monthly.join(
        prior,
        on=F.col("esp_id").eqNullSafe(F.col("_esp")) & (F.col("mes") == F.col("_mes")),
        how="left",
    )
    prev = F.coalesce(F.col("visitas_anio_previo"), F.lit(0)).cast("long")
    names = especialidad.select(F.col("esp_id").alias("_e"), F.col("nombre").alias("especialidad"))
    return (
        joined.join(names, on=F.col("esp_id") == F.col("_e"), how="left")
        .select(
            F.col("esp_id").cast("int"), "mes", "especialidad",
            F.col("visitas").cast("long"), prev.alias("visitas_anio_previo"),
            F.when(prev == 0, F.lit(None).cast("double"))
            .otherwise((F.col("visitas") - prev).cast("double") / prev).alias("variacion"),
        )
    )


# Age bands of the senior discount, plus ages above 120; unknown ages are
# reported as 'sin_dato'.
PATIENT_AGE_BANDS = (
    Band(None, 65, "<65", high_strict=True),
    Band(65, 70, "65-70"),
    Band(71, 75, "71-75"),
    Band(76, 80, "76-80"),
    Band(81, 85, "81-85"),
    Band(86, 120, "86-120"),
    Band(120, None, ">120", low_strict=True),
)


def patient_age_bands(paciente: DataFrame, as_of: _dt.date) -> DataFrame:
    """Patients per senior-discount age band at ``as_of``."""
    age = whole_years("fecha_nacimiento", as_of)
    banda = F.when(F.col("fecha_nacimiento").isNull(), F.lit("sin_dato")).otherwise(
        classify_bands(age, PATIENT_AGE_BANDS))
    return paciente.groupBy(banda.alias("banda")).agg(
        F.count(F.lit(1)).alias("pacientes"))


def visit_reference_quarantine(atencion: DataFrame, paciente: DataFrame, medico: DataFrame,
                               especialidad: DataFrame) -> DataFrame:
    """Visits whose patient, doctor or specialty cannot be resolved, one row per problem.

    The unknown keys are found among the distinct keys of the visits, so a
    doctor with a tenth of all visits is one row there, and only visits with an
    unknown key are deduplicated.
    """
    visits = atencion.select("ate_id", "pac_run", "med_run", "esp_id")

    def unresolved(key: str, known: DataFrame, motivo: str) -> DataFrame:
        unknown = visits.select(key).distinct().join(known.select(key), on=key, how="left_anti")
        rows = visits.join(unknown.withColumnRenamed(key, "_key"), F.col(key).eqNullSafe(F.col("_key")),
                           "left_semi")
        return distinct_visits(rows).select(
            F.col("ate_id").cast("long"), F.lit(motivo).alias("motivo"), F.col("pac_run").cast("long"),
            F.col("med_run").cast("long"), F.col("esp_id").cast("int"))

    return unresolved("pac_run", paciente, "paciente").unionByName(
        unresolved("med_run", medico, "medico")).unionByName(
        unresolved("esp_id", especialidad, "especialidad"))


def write_visit_quarantine(atencion: DataFrame, paciente: DataFrame, medico: DataFrame,
                           especialidad: DataFrame, quarantine_target: str,
                           clean_target: str) -> None:
    """Write unresolved visits apart from the clean ones."""
    bad = atencion.sparkSession.read.parquet(full_refresh(
        visit_reference_quarantine(atencion, paciente, medico, especialidad), quarantine_target))
    clean = distinct_visits(atencion).join(bad.select("ate_id"), on="ate_id", how="left_anti")
    full_refresh(clean, clean_target)


EPISODE_GAP_DAYS = 30


def patient_care_episodes(atencion: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Each patient's visits grouped into episodes of care.

    A visit at most ``gap_days`` after the one before belongs to the same
    episode.  One row per patient and episode with its first and last day,
    visits, doctors and known specialties.
    """
    in_order = Window.partitionBy("pac_run").orderBy("fecha_atencion", "ate_id")
    starts = F.coalesce(
        F.datediff("fecha_atencion", F.lag("fecha_atencion").over(in_order)) > gap_days, F.lit(True))
    return distinct_visits(atencion).withColumn("_starts", starts.cast("int")) \
        .withColumn("_episode", F.sum("_starts").over(in_order)) \
        .groupBy("pac_run", "_episode").agg(
            F.min("fecha_atencion").alias("inicio"), F.max("fecha_atencion").alias("fin"),
            F.count(F.lit(1)).alias("visitas"), F.size(F.collect_set("med_run")).cast("long").alias("medicos"),
            F.size(F.collect_set("esp_id")).cast("long").alias("especialidades")).drop("_episode")


# --- queries over a folder of tables ----------------------------------------------


def patient_care_episodes_query(spark: SparkSession, path: str) -> DataFrame:
    return patient_care_episodes(tables(spark, path).atencion)


def dedupe_visits_query(spark: SparkSession, path: str) -> DataFrame:
    return dedupe_visits(tables(spark, path).atencion)


def monthly_visit_counts_by_unit_query(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return monthly_visit_counts_by_unit(t.atencion, t.medico)


def distinct_patients_per_doctor_query(spark: SparkSession, path: str) -> DataFrame:
    return distinct_patients_per_doctor(tables(spark, path).atencion)


def approx_distinct_patients_per_doctor_query(spark: SparkSession, path: str) -> DataFrame:
    return approx_distinct_patients_per_doctor(tables(spark, path).atencion)


def specialty_visit_trend_query(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return specialty_visit_trend(t.atencion, t.code_table("especialidad"))


def patient_age_bands_query(spark: SparkSession, path: str,
                            as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    return patient_age_bands(tables(spark, path).paciente, as_of)


def visit_reference_quarantine_query(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return visit_reference_quarantine(t.atencion, t.paciente, t.medico,
                                      t.code_table("especialidad"))
