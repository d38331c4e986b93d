"""Learned analyses with Spark MLlib: denial risk, patient segments, revenue forecast.

Training and scoring run as distributed MLlib jobs on the DataFrames; nothing
is collected to the driver beyond fitted coefficients and cluster centres.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# --- claim denial ----------------------------------------------------------------------------

HOLDOUT_LAST_DIGITS = ("0", "1")


def denial_features(claims_enriched: DataFrame) -> DataFrame:
    """Model inputs per enriched claim, plus the label (DENIED 1, APPROVED 0, else NULL) and holdout flag.

    Features use only claim and patient attributes, never the status, claim
    id, arrival time or file.
    """
    label = F.when(F.col("claim_status") == "DENIED", 1.0).when(F.col("claim_status") == "APPROVED", 0.0)
    return claims_enriched.select(
        "claim_id",
        "patient_id",
        "claim_status",
        label.alias("label"),
        F.substring(F.col("claim_id"), -1, 1).isin(*HOLDOUT_LAST_DIGITS).alias("holdout"),
        F.log1p(F.greatest(F.col("claim_amount"), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.col("age"), F.lit(0)).cast("double").alias("age"),
        F.col("related_procedures").cast("double").alias("related_procedures"),
        F.coalesce(F.month("claim_date"), F.lit(0)).cast("double").alias("care_month"),
        F.coalesce(F.nullif(F.upper(F.trim("gender")), F.lit("")), F.lit("?")).alias("gender_key"),
        F.coalesce(F.col("age_group"), F.lit("?")).alias("age_group_key"),
    )


def denial_pipeline() -> Pipeline:
    idx = StringIndexer(
        inputCols=["gender_key", "age_group_key"], outputCols=["gender_ix", "age_group_ix"], handleInvalid="keep"
    )
    enc = OneHotEncoder(inputCols=["gender_ix", "age_group_ix"], outputCols=["gender_v", "age_group_v"])
    vec = VectorAssembler(
        inputCols=["log_amount", "age", "related_procedures", "care_month", "gender_v", "age_group_v"],
        outputCol="raw",
    )
    scale = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4)
    return Pipeline(stages=[idx, enc, vec, scale, lr])


def train_denial_model(claims_enriched: DataFrame) -> PipelineModel:
    """Fit on labelled claims outside the holdout."""
    rows = denial_features(claims_enriched)
    return denial_pipeline().fit(rows.where(F.col("label").isNotNull() & ~F.col("holdout")))


def score_denials(model: PipelineModel, claims_enriched: DataFrame) -> DataFrame:
    """One row per enriched claim with the modelled chance that it is denied."""
    scored = model.transform(denial_features(claims_enriched))
    return scored.select(
        "claim_id", "patient_id", "claim_status", vector_to_array("probability")[1].alias("p_denied")
    )


def claim_denial_model(claims_enriched: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train (saving the model when ``model_path`` is given) and score every enriched claim."""
    model = train_denial_model(claims_enriched)
    if model_path:
        model.write().overwrite().save(model_path)
    return score_denials(model, claims_enriched)


def holdout_quality(scores: DataFrame) -> DataFrame:
    """Area under the ROC curve and calibration of ``p_denied`` on the labelled holdout claims.

    The AUC comes from MLlib's distributed binary-classification metrics,
    which sort and bin the scores across the cluster. Returns one row with
    ``auc``, ``mean_p`` and ``denial_rate``.
    """
    rows = denial_features_from_scores(scores)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="p_denied", labelCol="label", metricName="areaUnderROC"
    ).evaluate(rows)
    return rows.agg(
        F.lit(float(auc)).alias("auc"), F.avg("p_denied").alias("mean_p"), F.avg("label").alias("denial_rate")
    )


def denial_features_from_scores(scores: DataFrame) -> DataFrame:
    label = F.when(F.col("claim_status") == "DENIED", 1.0).when(F.col("claim_status") == "APPROVED", 0.0)
    return scores.where(
        F.substring("claim_id", -1, 1).isin(*HOLDOUT_LAST_DIGITS) & label.isNotNull()
    ).select("p_denied", label.alias("label"))


# --- patient segments ------------------------------------------------------------------------


def patient_segments(patient_summary: DataFrame, as_of: date, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster clean roster rows into ``k`` segments by claim value, procedures, age and recency.

    Features are log claim total, procedure count, age and days since the last
    claim (or procedure), standardised; MLlib k-means (k-means|| start) fits
    and assigns. Each row keeps its features so segments can be described.
    """
    last_seen = F.greatest(F.col("last_claim_date"), F.col("last_procedure_date"))
    rows = patient_summary.select(
        "patient_id",
        "received_at",
        F.log1p("total_claim_amount").alias("log_claim_value"),
        F.col("total_procedures").cast("double").alias("procedures"),
        F.col("age").cast("double").alias("age"),
        F.coalesce(F.datediff(F.lit(as_of), last_seen), F.lit(3650)).cast("double").alias("recency_days"),
    )
    feats = ["log_claim_value", "procedures", "age", "recency_days"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feats, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    assigned = pipeline.fit(rows).transform(rows)
    return assigned.select(
        "patient_id", F.col("segment").cast("int").alias("segment"),
        F.expm1("log_claim_value").alias("total_claim_amount"), "procedures", "age", "recency_days",
    )


# --- monthly forecast ------------------------------------------------------------------------


def last_complete_month(claims: DataFrame) -> str | None:
    """The month before the one by which 99% of all claim lines had arrived, as yyyy-MM."""
    arrived = F.timestamp_micros(F.percentile_approx(F.unix_micros("received_at"), 0.99, 10_000))
    return claims.select(F.date_format(F.add_months(arrived, -1), "yyyy-MM")).first()[0]


def monthly_revenue_forecast(monthly_metrics: DataFrame, last_month: str | None, horizon: int = 6) -> DataFrame:
    """Forecast revenue and claim volume for the ``horizon`` months after the last complete month.

    Every month up to ``last_month`` (yyyy-MM) is fitted, later ones are still incomplete. Each
    series is fitted by linear regression on a trend plus calendar-month indicators; the monthly
    table is small, one row per month.
    """
    m = monthly_metrics.where(F.col("month").isNotNull()).select(
        "month", "total_revenue", F.col("total_claims").cast("double").alias("total_claims")
    )
    full = m.where(F.col("month") <= F.lit(last_month))
    idx = F.year(F.to_date("month", "yyyy-MM")) * 12 + F.month(F.to_date("month", "yyyy-MM"))
    base = full.withColumn("t", idx.cast("double")).withColumn(
        "mm", F.month(F.to_date("month", "yyyy-MM")).cast("string")
    )
    future = (
        base.select(F.max("t").alias("t0"))
        .select("t0", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
        .select((F.col("t0") + F.col("k")).alias("t"))
        .withColumn("mm", (((F.col("t") - 1) % 12) + 1).cast("int").cast("string"))
        .withColumn(
            "month",
            F.format_string("%04d-%02d", F.floor((F.col("t") - 1) / 12).cast("int"), (((F.col("t") - 1) % 12) + 1).cast("int")),
        )
    )
    enc = Pipeline(
        stages=[
            StringIndexer(inputCol="mm", outputCol="mm_ix", handleInvalid="keep",
                          stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCol="mm_ix", outputCol="mm_v", dropLast=False),
            VectorAssembler(inputCols=["t", "mm_v"], outputCol="features"),
        ]
    ).fit(base)
    train = enc.transform(base)
    ahead = enc.transform(future)
    out = ahead.select("month", "t")
    for target in ("total_revenue", "total_claims"):
        model = LinearRegression(featuresCol="features", labelCol=target, regParam=0.01).fit(train)
        pred = model.transform(ahead).select("t", F.greatest(F.col("prediction"), F.lit(0.0)).alias(f"forecast_{target}"))
        out = out.join(pred, "t")
    return out.orderBy("t").select(
        "month",
        F.col("forecast_total_revenue").alias("forecast_revenue"),
        F.round("forecast_total_claims").cast("bigint").alias("forecast_claims"),
    )
