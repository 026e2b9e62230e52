"""Jobs over clinic intake submissions: validation, derived values, rule scores,
findings and the full model-plus-rules assessment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube.functions import intake as R
from vitalcube.operators import rules
from vitalcube.session import new_work_dir
from vitalcube.sources import tables


def _intake(spark: SparkSession, root: str) -> DataFrame:
    return tables.intake_submissions(spark, root)


def intake_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per submission row: is_valid and the failed checks in check order."""
    df = rules.with_derived(_intake(spark, root))
    return df.select("submission_id", "is_valid", "failed")


def intake_age_bands(spark: SparkSession, root: str) -> DataFrame:
    return _intake(spark, root).select("submission_id", "raw_age", R.age_band().alias("age_band"))


def intake_bmi(spark: SparkSession, root: str) -> DataFrame:
    return _intake(spark, root).select("submission_id", R.bmi().alias("bmi"))


def intake_labels(spark: SparkSession, root: str) -> DataFrame:
    df = rules.decode_labels(_intake(spark, root))
    return df.select("submission_id", "sex_label", "education_label", "income_label", "genhlth_label")


def intake_body_scores(spark: SparkSession, root: str) -> DataFrame:
    df = _intake(spark, root).withColumn("bmi", R.bmi())
    return df.select("submission_id", R.body_score(F.col("bmi"), F.col("raw_age")).alias("body_score"))


def intake_cardio_scores(spark: SparkSession, root: str) -> DataFrame:
    return _intake(spark, root).select("submission_id", R.cardio_score().alias("cardio_score"))


def intake_lifestyle_scores(spark: SparkSession, root: str) -> DataFrame:
    return _intake(spark, root).select("submission_id", R.lifestyle_score().alias("lifestyle_score"))


def intake_medical_findings(spark: SparkSession, root: str) -> DataFrame:
    df = rules.with_findings(_intake(spark, root).withColumn("bmi", R.bmi()))
    return df.select("submission_id", F.col("medical_finding").alias("finding"), F.col("medical_kind").alias("kind"))


def intake_lifestyle_findings(spark: SparkSession, root: str) -> DataFrame:
    df = rules.with_findings(_intake(spark, root).withColumn("bmi", R.bmi()))
    return df.select("submission_id", F.col("lifestyle_finding").alias("finding"), F.col("lifestyle_kind").alias("kind"))


def intake_finding_lists(spark: SparkSession, root: str) -> DataFrame:
    df = rules.with_finding_lists(rules.with_findings(_intake(spark, root).withColumn("bmi", R.bmi())))
    return df.select("submission_id", "risk_findings", "protective_findings")


RULE_OUTPUT = (
    "submission_id", "clinic_id", "received_at", "is_valid", "failed", "age_band", "bmi", "body_score",
    "cardio_score", "lifestyle_score", "risk_findings", "protective_findings",
)


def rule_assessment(df: DataFrame) -> DataFrame:
    """One assessed row per distinct submission of ``df``."""
    return rules.assess(rules.distinct_submissions(df)).select(*RULE_OUTPUT)


def intake_rule_assessment(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Batch rule assessment, one row per submission, written as a table."""
    path = out_path or new_work_dir(spark, "intake-assessment")
    rule_assessment(_intake(spark, root)).write.parquet(path)
    return spark.read.parquet(path)
