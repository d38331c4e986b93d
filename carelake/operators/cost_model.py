"""The chance that a patient's claims of the next year leave the lowest risk tier, learned from past years."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.parse import exact_money_sum
from carelake.rules import DEFAULT_RULES, Rules

FEATURES = ["log_past", "log_last_year", "log_year_before", "claims", "log_largest", "active_years", "procedures", "age", "age_squared"]
TRAINING_YEARS = 3


def start_of(year: int) -> Column:
    return F.lit(datetime(year, 1, 1, tzinfo=timezone.utc)).cast("timestamp")


def known_at(year: int, patients: DataFrame, claims: DataFrame, procedures: DataFrame) -> DataFrame:
    """(patient_id, past_amount, features) from rows received before the start of ``year``."""
    c, p = (rows.where(F.col("received_at") < start_of(year)) for rows in (claims, procedures))
    in_year = lambda y: F.when(F.year("claim_date") == y, F.col("claim_amount"))
    spent = c.groupBy("patient_id").agg(
        exact_money_sum("claim_amount").alias("past_amount"),
        F.log1p(exact_money_sum(in_year(year - 1))).alias("log_last_year"),
        F.log1p(exact_money_sum(in_year(year - 2))).alias("log_year_before"),
        F.log1p(F.count(F.lit(1))).alias("claims"),
        F.log1p(F.max("claim_amount")).alias("log_largest"),
        F.count_distinct(F.year("claim_date")).cast("double").alias("active_years"),
    )
    performed = p.groupBy("patient_id").agg(F.log1p(F.count(F.lit(1))).alias("procedures"))
    ages = patients.groupBy("patient_id").agg((F.max("age") / 100).alias("age"))
    rows = ages.join(spent, "patient_id", "left").join(performed, "patient_id", "left").fillna(0.0)
    return rows.withColumns({"log_past": F.log1p("past_amount"), "age_squared": F.col("age") * F.col("age")})


def costly(year: int, claims: DataFrame, rules: Rules) -> DataFrame:
    """(patient_id, label): 1 if the claims of care in ``year`` sum to more than the lowest tier."""
    cost = claims.where(F.year("claim_date") == year).groupBy("patient_id").agg(exact_money_sum("claim_amount").alias("cost"))
    return cost.select("patient_id", (F.col("cost") > rules.medium_risk_above).cast("double").alias("label"))


def patient_cost_model(
    patients_clean: DataFrame,
    claims_clean: DataFrame,
    procedures_clean: DataFrame,
    year: int,
    target_root: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score each patient known at the start of ``year``: patient_id, past_amount and p_high.

    The model learns from the three years before: from what was known of a patient at the start
    of each, and from the claims of that year. A fifth of the patients is held out, and their area
    under the ROC curve and mean score are written as ``quality``. Nothing received since the
    start of ``year`` has any influence. The model is saved, and the scores are a dataset.
    """
    spark = patients_clean.sparkSession
    now = [rows.where(F.col("received_at") < start_of(year)) for rows in (patients_clean, claims_clean, procedures_clean)]
    for past in range(year - TRAINING_YEARS, year):
        labelled = known_at(past, *now).join(costly(past, now[1], rules), "patient_id", "left").fillna(0.0, ["label"])
        labelled.write.parquet(f"{target_root}/training/year={past}")
    examples = spark.read.parquet(f"{target_root}/training")
    held_out = F.pmod(F.xxhash64("patient_id"), F.lit(5)) == 0

    vector = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    fit = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4)
    model = Pipeline(stages=[vector, scale, fit]).fit(examples.where(~held_out))
    model.write().save(f"{target_root}/model")
    score_quality(model, examples.where(held_out)).write.parquet(f"{target_root}/quality")

    scores = with_chance(model, known_at(year, *now)).select("patient_id", "past_amount", "p_high")
    scores.write.parquet(f"{target_root}/scores")
    return spark.read.parquet(f"{target_root}/scores")


def with_chance(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("p_high", vector_to_array("probability")[1])


def score_quality(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """One row: auc, mean_p and the true share among the examples."""
    scored = with_chance(model, examples)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_high", labelCol="label").evaluate(scored)
    return scored.agg(F.lit(float(auc)).alias("auc"), F.avg("p_high").alias("mean_p"), F.avg("label").alias("true_share"))
