"""Late-payment risk: probability that an open visit bill will be paid late.

Training rows are bills due and paid before the processing date, labelled
late when paid after the due instant; bills due later are left out of
training because only their early payments could have been observed yet.
Open bills (no payment by the end of the processing date) are scored: one past
its due instant can only be paid late and has probability 1, the others get
the model's.

Features are built with DataFrame aggregates and joins: specialty and the
doctor's unit (one-hot), patient age, whether the due instant carries a time
of day, the visit-to-due gap, and the patient's payment history (closed bills
and late share among the bills due earlier, all that is known of a new bill).  The model is
Spark ML's logistic regression, fitted with distributed gradient aggregation
over a checkpointed feature table; no rows are collected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchrules.functions.columns import micros_between, whole_years
from batchrules.plans import PROCESS_DATE
from batchrules.plans.clinic.payments import bills
from batchrules.session import new_work_path
from batchrules.sources.tables import tables

NUMERIC_FEATURES = ["edad", "con_hora", "dias_visita_venc", "historial_n", "historial_tarde"]
CATEGORICAL_FEATURES = ["esp_id", "uni_id"]


def bill_features(atencion: DataFrame, pago_atencion: DataFrame, paciente: DataFrame,
                  medico: DataFrame, as_of: _dt.date) -> DataFrame:
    """Every bill with its features, a ``closed``/``open`` flag and, if closed, its label."""
    cutoff = F.lit((as_of + _dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    b = bills(atencion, pago_atencion)
    paid_by_cutoff = F.col("fecha_pago").isNotNull() & (F.col("fecha_pago") < cutoff)
    b = b.withColumn("_closed", paid_by_cutoff & (F.col("fecha_venc_pago") < cutoff)) \
         .withColumn("_open", ~paid_by_cutoff) \
         .withColumn("tarde", F.when(paid_by_cutoff,
                                     (F.col("fecha_pago") > F.col("fecha_venc_pago")).cast("int")))
    earlier = Window.partitionBy("pac_run").orderBy("fecha_venc_pago", "ate_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    feats = (
        b.withColumn("historial_n", F.count_if("_closed").over(earlier).cast("double"))
        .withColumn("_h_late", F.sum(F.when(F.col("_closed"), F.col("tarde"))).over(earlier))
        .join(paciente.select("pac_run", "fecha_nacimiento"), on="pac_run", how="left")
        .join(medico.select("med_run", "uni_id"), on="med_run", how="left")
        .withColumn("historial_tarde", F.when(
            F.col("historial_n") > 0,
            F.col("_h_late") / F.col("historial_n"))
            .otherwise(F.lit(0.0)))
        .withColumn("edad", F.coalesce(whole_years("fecha_nacimiento", as_of), F.lit(-1))
                    .cast("double"))
        .withColumn("con_hora", (F.col("fecha_venc_pago").cast("date").cast("timestamp_ntz")
                                 != F.col("fecha_venc_pago")).cast("double"))
        .withColumn("dias_visita_venc",
                    (micros_between(F.col("fecha_atencion").cast("timestamp_ntz"),
                                    "fecha_venc_pago") / F.lit(86_400_000_000.0)))
        .withColumn("_overdue", F.col("_open") & (F.col("fecha_venc_pago") < cutoff))
        .withColumn("esp_id", F.coalesce(F.col("esp_id").cast("string"), F.lit("none")))
        .withColumn("uni_id", F.coalesce(F.col("uni_id").cast("string"), F.lit("none")))
    )
    return feats


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 30) -> Pipeline:
    """Category indexing and encoding, feature assembly and a logistic regression."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
        outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="tarde",
                               regParam=reg_param, maxIter=max_iter, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_risk_model(features: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on the closed bills, store the model and return the stored copy.

    The stored copy carries no training summary, so scoring tasks never
    serialize the session the model was fitted in.  ``model_path`` defaults to
    a fresh folder under the shared checkpoint folder; an existing path is
    refused, never replaced.
    """
    train = features.where("_closed").withColumn("tarde", F.col("tarde").cast("double"))
    fitted = risk_pipeline().fit(train)
    path = model_path or new_work_path(features.sparkSession, "late_payment_risk_model")
    fitted.write().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``prob_tarde``: the model's probability of a late payment per row."""
    return model.transform(rows).withColumn(
        "prob_tarde", vector_to_array(F.col("probability"))[1])


def late_payment_risk(atencion: DataFrame, pago_atencion: DataFrame, paciente: DataFrame,
                      medico: DataFrame, as_of: _dt.date) -> DataFrame:
    """Open bills with their probability of being paid late.

    The feature table is checkpointed once: model fitting passes over it
    several times, and scoring reads it again, without re-running its joins.
    """
    feats = bill_features(atencion, pago_atencion, paciente, medico, as_of).checkpoint(eager=True)
    model = fit_risk_model(feats)
    return score(model, feats.where("_open")).select(
        F.col("ate_id").cast("long"), F.col("pac_run").cast("long"),
        F.col("fecha_venc_pago"),
        F.when(F.col("_overdue"), 1.0).otherwise(F.col("prob_tarde")).alias("prob_tarde"))


def late_payment_risk_query(spark: SparkSession, path: str,
                            as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return late_payment_risk(t.atencion, t.pago_atencion, t.paciente, t.medico, as_of)
