"""Imputing missing yearly income of prospective buyers with Spark ML.

A gradient-boosted tree regressor learns income from the buyer's
occupation, education, marital status, gender, household counts, house
ownership and age. Training and scoring are distributed Spark ML jobs;
NULL categories become their own category and a missing age its own value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import PROSPECTIVE_BUYERS, read_table, table_path

CATEGORIES = ("occupation", "education", "marital_status", "gender")
COUNTS = ("total_children", "number_children_at_home", "number_cars_owned", "house_owner_flag")
AGE_ON = dt.date(2025, 1, 1)
INCOME_CAP = 1_000_000.0
MISSING = "(missing)"


def features(buyers: DataFrame) -> DataFrame:
    """Model inputs: categories with NULL as its own value, counts, age in whole years."""
    age = F.floor(F.months_between(F.lit(AGE_ON), F.col("birth_date")) / 12)
    return buyers.select(
        "prospective_buyer_key",
        F.col("yearly_income").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in CATEGORIES],
        *[F.coalesce(F.col(c), F.lit(-1)).cast("double").alias(c) for c in COUNTS],
        F.coalesce(age, F.lit(-1)).cast("double").alias("age"))


def income_pipeline(seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in CATEGORIES]
    assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in CATEGORIES] + list(COUNTS) + ["age"],
                                outputCol="features")
    # Shallow trees on row subsamples: incomes are noisy around group levels.
    model = GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4,
                         stepSize=0.1, subsamplingRate=0.7, seed=seed)
    return Pipeline(stages=[*indexers, assembler, model])


def fit_income_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    return income_pipeline(seed).fit(train)


def predict_income(model: PipelineModel, rows: DataFrame) -> DataFrame:
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(INCOME_CAP))
    return model.transform(rows).select("prospective_buyer_key",
                                        clipped.alias("predicted_income"))


def impute_income(buyers: DataFrame) -> DataFrame:
    """Predicted income for every buyer whose income is NULL."""
    rows = features(buyers)
    model = fit_income_model(rows.where(F.col("label").isNotNull()))
    return predict_income(model, rows.where(F.col("label").isNull()))


def buyer_income_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Learn income from buyer attributes; predict it where it is missing."""
    buyers = read_table(spark, table_path(folder, "prospective_buyers"), schema=PROSPECTIVE_BUYERS)
    return impute_income(buyers)


def holdout_errors(buyers: DataFrame, seed: int = 11) -> tuple[float, float]:
    """Mean absolute error of the model and of the occupation-mean baseline.

    A random fifth of the buyers with known income is held out; both the
    model and the baseline (occupation mean, overall mean for NULL
    occupation) are fitted on the rest.
    """
    rows = features(buyers.withColumn("__occ", F.col("occupation"))).where(
        F.col("label").isNotNull())
    rows = rows.join(buyers.select("prospective_buyer_key", F.col("occupation").alias("__occ")),
                     "prospective_buyer_key")
    train, test = rows.randomSplit([0.8, 0.2], seed)
    model = fit_income_model(train.drop("__occ"))
    scored = predict_income(model, test.drop("__occ")).join(
        test.select("prospective_buyer_key", "label", "__occ"), "prospective_buyer_key")
    overall = train.agg(F.avg("label")).first()[0]
    means = train.where(F.col("__occ").isNotNull()).groupBy("__occ").agg(
        F.avg("label").alias("occ_mean"))
    errors = scored.join(means, "__occ", "left").select(
        F.abs(F.col("predicted_income") - F.col("label")).alias("model_err"),
        F.abs(F.coalesce("occ_mean", F.lit(overall)) - F.col("label")).alias("base_err"))
    errs = errors.agg(F.avg("model_err"), F.avg("base_err")).first()
    return float(errs[0]), float(errs[1])
