"""Learned scores over employee records: attrition risk and engagement.

Both models are Spark ML pipelines trained and applied on the cluster:
categorical attributes are indexed and one-hot encoded, numeric attributes
are assembled next to them, and a regularized linear model is fitted. The
features are attributes an employee record carries before anyone leaves;
status, termination type and description are left out because they record
the leaving itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.cleaning import DAY_MONTH_YYYY, parse_date, to_int
from tierflow.plans.hr import current_employees, department, latest_surveys
from tierflow.sources.files import read_table
from tierflow.sources.tables import checkpointed

CATEGORICAL = [
    "department", "division", "business_unit", "pay_zone", "employee_type", "employee_classification_type",
    "performance_score", "title", "state", "gender_code", "race_desc", "marital_desc",
]
NUMERIC = ["rating", "tenure_years", "age_years"]


def employee_features(employees: DataFrame) -> DataFrame:
    """Model inputs per current employee, as of the arrival of its record."""
    as_of = F.to_date("processing_time")
    dob = parse_date("dob", DAY_MONTH_YYYY)
    cats = [department().alias("department")] + [
        F.coalesce(F.upper(F.trim(c)), F.lit("?")).alias(c) for c in CATEGORICAL if c != "department"
    ]
    return employees.select(
        "employee_id",
        "exit_date",
        *cats,
        F.coalesce(to_int("current_employee_rating").cast("double"), F.lit(3.0)).alias("rating"),
        F.coalesce(F.datediff(F.least(as_of, F.col("exit_date")), F.col("start_date")) / 365.25, F.lit(0.0)).alias("tenure_years"),
        F.coalesce(F.datediff(as_of, dob) / 365.25, F.lit(40.0)).alias("age_years"),
    ).withColumn("department", F.coalesce(F.col("department"), F.lit("?")))


def _pipeline(estimator) -> Pipeline:
    # One indexer for all categorical columns: one pass over the data to learn the labels.
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    return Pipeline(stages=[idx, enc, vec, estimator])


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit with the training rows kept in memory (spilling to disk) across the solver's passes."""
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


@dataclass
class Fitted:
    """A model fitted on all labelled rows, and what the same fit without the held-out rows scores on those."""
    model: PipelineModel
    held_out_metric: float


def _measured(estimator, evaluator: Evaluator, labeled: DataFrame, seed: int, test_share: float) -> Fitted:
    train, test = labeled.randomSplit([1 - test_share, test_share], seed)
    metric = evaluator.evaluate(_fit(_pipeline(estimator), train).transform(test))
    return Fitted(_fit(_pipeline(estimator), labeled), metric)


def fit_attrition(features: DataFrame, seed: int = 7, test_share: float = 0.2) -> Fitted:
    """Logistic regression of 'has left' on the attributes; held-out area under ROC."""
    labeled = features.withColumn("label", F.col("exit_date").isNotNull().cast("double"))
    model = LogisticRegression(maxIter=50, regParam=0.05, elasticNetParam=0.0)
    return _measured(model, BinaryClassificationEvaluator(metricName="areaUnderROC"), labeled, seed, test_share)


def attrition_scores(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, float]:
    # Stored once: fitting, evaluating and scoring all read the same feature rows.
    feats = checkpointed(employee_features(current_employees(read_table(spark, tables_dir, "employee_feed"))))
    fitted = fit_attrition(feats)
    stayers = feats.where(F.col("exit_date").isNull())
    scored = fitted.model.transform(stayers).select(
        "employee_id", "department", vector_to_array("probability")[1].alias("attrition_risk")
    )
    return scored, fitted.held_out_metric


def attrition_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of leaving for every current employee still on the books, learned from past leavers."""
    scored, _ = attrition_scores(spark, tables_dir)
    return scored


def engagement_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every current employee with its latest survey's engagement score, stored once."""
    feats = employee_features(current_employees(read_table(spark, tables_dir, "employee_feed")))
    surveys = latest_surveys(read_table(spark, tables_dir, "survey_feed")).select("employee_id", "engagement_score")
    return checkpointed(feats.join(surveys, "employee_id", "left"))


def fit_engagement(labeled: DataFrame, seed: int = 7, test_share: float = 0.2) -> Fitted:
    """Ridge regression of the engagement score (1 to 5) on attributes; held-out RMSE."""
    usable = labeled.where(F.col("engagement_score").between(1, 5)).withColumn("label", F.col("engagement_score").cast("double"))
    model = LinearRegression(maxIter=50, regParam=0.5, elasticNetParam=0.0)
    return _measured(model, RegressionEvaluator(metricName="rmse"), usable, seed, test_share)


def engagement_score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted engagement score (1 to 5) for every current employee, learned from surveyed ones."""
    labeled = engagement_training_set(spark, tables_dir)
    fitted = fit_engagement(labeled)
    predicted = fitted.model.transform(labeled)
    return predicted.select(
        "employee_id", "department", F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("predicted_engagement"),
        F.col("engagement_score").alias("surveyed_engagement"),
    )
