"""Community-service roster: doctors with fewer prior-year visits than the busiest.

Plan: prior-year visits are filtered in the scan and counted per doctor as an
exact distinct count, which Spark runs as a two-level aggregate (doctor and
visit first, then doctor), so one doctor holding a large share of the visits
is spread over many tasks.  The counts are joined to the doctor table with a
left join so idle doctors keep a zero.  The peak is a one-row aggregate used
as a scalar subquery, never a cross join.  Ids are assigned after the filter,
in sort order, by :func:`assign_ordered_ids`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.functions.columns import format_run_zeroed, in_year
from batchrules.functions.rules import full_name, institutional_email, service_destination
from batchrules.operators.relational import (
    assign_ordered_ids,
    count_matches_by,
    filter_below_peak,
    peak_group_count,
    shared_values,
)
from batchrules.plans import PROCESS_DATE
from batchrules.session import new_work_path
from batchrules.sources.checks import constraint_violations
from batchrules.sources.schemas import OUTPUT_SCHEMAS, ROSTER_CONSTRAINTS
from batchrules.sources.sinks import (
    LoadReport,
    current_path,
    full_refresh,
    publish_checked,
    publish_if_nonempty,
    recreate_table,
)
from batchrules.sources.tables import tables


def doctor_totals(medico: DataFrame, atencion: DataFrame, year: int) -> DataFrame:
    """Every doctor of ``medico`` with the distinct visits dated in ``year`` (0 if none)."""
    visits = atencion.where(in_year("fecha_atencion", year)).select("med_run", "ate_id")
    return count_matches_by(medico, visits, "med_run", "ate_id", "total_aten_medicas")


def doctor_visit_counts(medico: DataFrame, atencion: DataFrame, as_of: _dt.date) -> DataFrame:
    """Every doctor with its unit and distinct prior-year visits (0 if none)."""
    return doctor_totals(medico, atencion, as_of.year - 1).select(
        F.col("med_run").cast("long"), F.col("uni_id").cast("int"),
        F.col("total_aten_medicas").cast("long"))


def peak_visit_count(medico: DataFrame, atencion: DataFrame, as_of: _dt.date) -> DataFrame:
    """The largest prior-year total over all doctors (0 if none) and how many reach it."""
    totals = doctor_totals(medico, atencion, as_of.year - 1).checkpoint(eager=True)
    stats = totals.agg(
        F.coalesce(F.max("total_aten_medicas"), F.lit(0)).cast("long").alias("peak"))
    return stats.select(
        "peak",
        totals.where(F.col("total_aten_medicas") == stats.scalar())
        .agg(F.count(F.lit(1)).cast("long")).scalar().alias("en_peak"),
    )


def community_service_roster(medico: DataFrame, unidad: DataFrame, atencion: DataFrame,
                             as_of: _dt.date) -> DataFrame:
    """Doctors of known units strictly below the peak, with email, destination and ids.

    The peak is taken over every doctor, whatever the unit, so a doctor whose
    unit is unknown can set it without being listed; a peak of 0 lists nobody.
    """
    # One row per doctor, stored once: the peak and the roster both read it,
    # so the year's visits are aggregated a single time.
    totals = doctor_totals(medico, atencion, as_of.year - 1).checkpoint(eager=True)
    peak = peak_group_count(totals, "total_aten_medicas")
    listed = filter_below_peak(
        totals.join(unidad.select("uni_id", F.col("nombre").alias("unidad")), on="uni_id",
                    how="inner"),
        "total_aten_medicas", peak)
    rows = listed.select(
        F.col("unidad"),
        F.col("apaterno"),
        F.col("med_run"),
        format_run_zeroed("med_run", "dv_run").alias("run_medico"),
        full_name("pnombre", "snombre", "apaterno", "amaterno").alias("nombre_medico"),
        institutional_email("unidad", "apaterno", "med_run").alias("correo_institucional"),
        F.col("total_aten_medicas").cast("long"),
        service_destination("uni_id", "total_aten_medicas").alias("destinacion"),
    )
    ided = assign_ordered_ids(rows, ["unidad", "apaterno", "med_run"], "id_med_scomun")
    return ided.select(*OUTPUT_SCHEMAS["medico_servicio_comunidad"].fieldNames())


def roster_constraint_violations(roster: DataFrame) -> DataFrame:
    """Breaches of the roster table's declared constraints, one row per breach."""
    c = ROSTER_CONSTRAINTS
    return constraint_violations(roster, "id_med_scomun", not_null=c["not_null"], key=c["key"],
                                 width=c["width"], max_value=c["max_value"])


def publish_roster(spark: SparkSession, roster: DataFrame, target: str,
                   table_name: str | None = None, check_widths: bool = False) -> LoadReport:
    """Recreate the roster table only if it has rows and no NULL or repeated key.

    Widths and two-digit limits are checked too when ``check_widths`` is set.
    On refusal the previous table stays and the report says why.
    """
    schema = OUTPUT_SCHEMAS["medico_servicio_comunidad"]

    def check(counts: dict[str, int], written: DataFrame) -> str | None:
        if counts["rows"] == 0:
            return "no rows to publish"
        breaches = roster_constraint_violations(written)
        if not check_widths:
            breaches = breaches.where(
                F.col("regla").startswith("not_null") | (F.col("regla") == "duplicate_key"))
        found = breaches.limit(1).collect()
        if found:
            return f"constraint breached: {found[0]['regla']}"
        return None

    report = publish_checked(spark, roster, target, schema, check)
    if report.published and table_name:
        recreate_table(spark, table_name, schema, current_path(spark, target))
    return report


def publish_valid_rows(spark: SparkSession, roster: DataFrame, target: str, held_back: str,
                       table_name: str) -> LoadReport:
    """Recreate the roster table with every row that meets its NULL and width rules.

    The published rows are numbered anew, in roster order.  The others are
    written to ``held_back`` with the broken rules in ``motivo``.  If no row
    is left, the previous table stays.
    """
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in ROSTER_CONSTRAINTS["not_null"]]
    rules += [F.when(F.length(c) > width, F.lit(f"width:{c}"))
              for c, width in ROSTER_CONSTRAINTS["width"].items()]
    checked = roster.withColumn("motivo", F.concat_ws(", ", *rules)).checkpoint(eager=True)
    full_refresh(checked.where(F.col("motivo") != ""), held_back)
    valid = assign_ordered_ids(
        checked.where(F.col("motivo") == "").withColumnRenamed("id_med_scomun", "_place"),
        ["_place"], "id_med_scomun")
    schema = OUTPUT_SCHEMAS["medico_servicio_comunidad"]
    report = publish_if_nonempty(spark, valid, target, schema)
    if report.published:
        recreate_table(spark, table_name, schema, current_path(spark, target))
    return report


def doctor_workload_by_unit(medico: DataFrame, unidad: DataFrame, atencion: DataFrame,
                            as_of: _dt.date) -> DataFrame:
    """Doctors, visits, busiest doctor and idle doctors per unit of the doctor table."""
    totals = doctor_totals(medico, atencion, as_of.year - 1)
    per_unit = totals.groupBy("uni_id").agg(
        F.count(F.lit(1)).alias("medicos"),
        F.sum("total_aten_medicas").cast("long").alias("visitas"),
        F.max("total_aten_medicas").cast("long").alias("max_visitas"),
        F.count_if(F.col("total_aten_medicas") == 0).alias("sin_visitas"),
    )
    return per_unit.join(unidad, on="uni_id", how="left").select(
        F.col("uni_id").cast("int"), "nombre", "medicos", "visitas", "max_visitas",
        "sin_visitas")


def duplicate_institutional_emails(roster: DataFrame) -> DataFrame:
    """Roster emails shared by several doctors, with their ids ascending."""
    return shared_values(roster, "correo_institucional", "id_med_scomun", "filas", "ids")


def roster_by_destination(roster: DataFrame) -> DataFrame:
    """Roster doctors per destination and unit, with their visits, for planning."""
    return roster.groupBy("destinacion", "unidad").agg(
        F.count(F.lit(1)).alias("medicos"),
        F.sum("total_aten_medicas").cast("long").alias("visitas"),
        F.min("id_med_scomun").alias("primer_id"),
        F.max("id_med_scomun").alias("ultimo_id"),
    )


def roster_peak_by_year(medico: DataFrame, unidad: DataFrame, atencion: DataFrame
                        ) -> DataFrame:
    """The roster selection for every calendar year with visits.

    Doctors without visits in a year are counted from table-wide totals rather
    than by pairing every doctor with every year.
    """
    doctors = medico.select("med_run", "uni_id").join(
        unidad.select("uni_id", F.lit(True).alias("_listed")), on="uni_id", how="left")
    n_doctors = doctors.agg(F.count(F.lit(1))).scalar()
    n_listed = doctors.agg(F.count_if(F.col("_listed").isNotNull())).scalar()
    visits = atencion.select("med_run", "ate_id",
                             F.year("fecha_atencion").cast("int").alias("anio"))
    years = visits.select("anio").distinct()
    # Doctors are first counted per year and total, so what the peak is looked
    # up in has one row per distinct total, not one per doctor.
    per_total = (visits.groupBy("med_run", "anio")
                 .agg(F.count_distinct("ate_id").alias("total"))
                 .join(doctors, on="med_run", how="inner")
                 .groupBy("anio", "total").agg(
                     F.count(F.lit(1)).alias("_n"), F.count("_listed").alias("_n_listed")))
    per_year = per_total.groupBy("anio").agg(
        F.max("total").alias("_peak"),
        F.sum("_n").alias("_visiting"),
        F.max_by("_n", "total").alias("_at_peak"),
        F.max_by("_n_listed", "total").alias("_listed_at_peak"),
    )
    y = years.join(per_year, on="anio", how="left")
    peak = F.coalesce(F.col("_peak"), F.lit(0)).cast("long")
    return y.select(
        F.col("anio"),
        peak.alias("peak"),
        F.when(peak == 0, n_doctors).otherwise(F.col("_at_peak")).cast("long").alias("en_peak"),
        F.when(peak == 0, F.lit(0)).otherwise(n_listed - F.col("_listed_at_peak"))
        .cast("long").alias("roster"),
        (n_doctors - F.coalesce(F.col("_visiting"), F.lit(0))).cast("long").alias("sin_visitas"),
    )


# --- queries over a folder of tables ----------------------------------------------


def community_service_roster_query(spark: SparkSession, path: str,
                                   as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return community_service_roster(t.medico, t.code_table("unidad"), t.atencion, as_of)


def community_service_roster_published_query(spark: SparkSession, path: str,
                                             as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    """What the catalog table ``medico_servicio_comunidad`` holds after a run."""
    name = "medico_servicio_comunidad"
    work = new_work_path(spark, name)
    publish_valid_rows(spark, community_service_roster_query(spark, path, as_of),
                       f"{work}/published", f"{work}/held_back", name)
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return spark.createDataFrame([], OUTPUT_SCHEMAS[name])


def roster_constraint_violations_query(spark: SparkSession, path: str,
                                       as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    return roster_constraint_violations(community_service_roster_query(spark, path, as_of))


def duplicate_institutional_emails_query(spark: SparkSession, path: str,
                                         as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    return duplicate_institutional_emails(community_service_roster_query(spark, path, as_of))


def roster_by_destination_query(spark: SparkSession, path: str,
                                as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    return roster_by_destination(community_service_roster_query(spark, path, as_of))


def doctor_visit_counts_query(spark: SparkSession, path: str,
                              as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return doctor_visit_counts(t.medico, t.atencion, as_of)


def peak_visit_count_query(spark: SparkSession, path: str,
                           as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return peak_visit_count(t.medico, t.atencion, as_of)


def doctor_workload_by_unit_query(spark: SparkSession, path: str,
                                  as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return doctor_workload_by_unit(t.medico, t.code_table("unidad"), t.atencion, as_of)


def roster_peak_by_year_query(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return roster_peak_by_year(t.medico, t.code_table("unidad"), t.atencion)
