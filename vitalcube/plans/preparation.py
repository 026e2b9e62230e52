"""Preparing the survey extract for classification: stratified split, class weights,
scaling, median imputation, winsorizing and feature vectors.

Fitted statistics (means, deviations, medians, quantiles) come from training rows
only, in one aggregate pass each, and are applied to every row as plain column
expressions, so the whole-table work stays a narrow, codegen-friendly projection.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.functions.clean import in_year
from vitalcube.operators import clean, features, split
from vitalcube.sources import tables

log = logging.getLogger(__name__)

# The measures in the order the logistic model's feature vector takes them.
VECTOR_MEASURES = ("BMI", "PhysHlth", "MentHlth")
# The code features that follow the scaled measures in the vector.
VECTOR_CODES = ("Age", "Sex", "Education", "Income", "GenHlth", "HighBP", "HighChol", "Smoker", "PhysActivity")


def _typed(spark: SparkSession, root: str, keep=("response_id", "interview_date")) -> DataFrame:
    return clean.typed_survey(tables.survey_responses(spark, root), keep)


def _train_year(df: DataFrame, year: int = 2015) -> DataFrame:
    return df.filter(in_year("interview_date", year))


def survey_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded stratified 80/20 split of the labelled survey rows (exact class quotas)."""
    rows = clean.typed_survey(tables.survey_responses(spark, root), ("response_id", "loaded_at", "source_file"))
    assigned, info = split.stratified_split(
        rows, presets.TARGET, tie_cols=["response_id", "loaded_at", "source_file", *presets.SURVEY_COLUMNS],
        test_fraction=presets.TEST_FRACTION, seed=presets.SEED,
    )
    log.warning("split: class counts %s, test quotas %s", info["class_counts"], info["quotas"])
    return assigned.select("response_id", presets.TARGET, "split")


def survey_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weight n / (k n_c) of each target label."""
    return split.class_weights(tables.survey_responses(spark, root), presets.TARGET)


def scaled_measures(spark: SparkSession, root: str) -> DataFrame:
    """BMI, MentHlth, PhysHlth z-scored with 2015 statistics, for every row."""
    rows = _typed(spark, root).select("response_id", "interview_date", *presets.MEASURES)
    out = features.standard_scale(_train_year(rows), rows, presets.MEASURES)
    return out.select("response_id", *presets.MEASURES)


def imputed_measures(spark: SparkSession, root: str) -> DataFrame:
    """Missing measures filled with exact 2015 medians, for every row."""
    rows = _typed(spark, root).select("response_id", "interview_date", *presets.MEASURES)
    out = features.median_impute(_train_year(rows), rows, presets.MEASURES)
    return out.select("response_id", *presets.MEASURES)


def forest_prepared_measures(spark: SparkSession, root: str) -> DataFrame:
    """Measures imputed with 2015 medians, then clipped to the 0.01 / 0.99 quantiles
    of the imputed 2015 rows."""
    rows = _typed(spark, root).select("response_id", "interview_date", *presets.MEASURES)
    out = features.impute_and_winsorize(_train_year(rows), rows, presets.MEASURES)
    return out.select("response_id", *presets.MEASURES)


def logistic_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One array of the 12 logistic features per row: the three measures scaled with
    2015 statistics, then the nine codes as they are; NULLs keep their slots."""
    rows = _typed(spark, root).select("response_id", "interview_date", *VECTOR_MEASURES, *VECTOR_CODES)
    scaled = features.standard_scale(_train_year(rows), rows, VECTOR_MEASURES)
    return features.feature_array(scaled, (*VECTOR_MEASURES, *VECTOR_CODES)).select("response_id", "features")


PREPARED_COLUMNS = (*presets.DEFAULT_DIMENSIONS, *presets.DEFAULT_MEASURES, presets.TARGET)


def prepare_for_classification(spark: SparkSession, root: str) -> DataFrame:
    """Coerce, clip the measures to quantile bounds fitted on all rows, keep the
    default feature groups, split labelled rows 80/20 (seed 42) and scale the measures
    with train statistics.  Rows without a label are counted and set aside."""
    src = tables.survey_responses(spark, root)
    typed = clean.typed_survey(src, ("response_id", "loaded_at", "source_file"))
    bounds = clean.collect_bounds(clean.quantile_bounds(typed, list(presets.MEASURES)))
    clipped = clean.winsorize(typed, bounds).select("response_id", "loaded_at", "source_file", *PREPARED_COLUMNS)
    unlabelled = clipped.filter(F.col(presets.TARGET).isNull()).count()
    log.warning("prepare_for_classification: %s rows set aside for a missing label", unlabelled)
    assigned, info = split.stratified_split(
        clipped, presets.TARGET, tie_cols=["response_id", "loaded_at", "source_file", *PREPARED_COLUMNS],
        test_fraction=presets.TEST_FRACTION, seed=presets.SEED,
    )
    log.warning("prepare_for_classification: class counts %s, test quotas %s", info["class_counts"], info["quotas"])
    stats = features.fit_mean_std(assigned.filter(F.col("split") == "train"), presets.DEFAULT_MEASURES)
    scaled = features.apply_scaling(assigned, stats)
    return scaled.select("response_id", "split", *PREPARED_COLUMNS)
