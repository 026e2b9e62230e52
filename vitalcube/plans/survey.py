"""Jobs over the survey extract (``survey_responses``): typing, cleaning, bounds,
row ids, dimensions, cubes and grouped rates.

Each job is a function of (spark, root), where ``root`` is the folder holding the
tables, and returns a lazy DataFrame unless it has to write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.functions.clean import in_year
from vitalcube.operators import clean, cube, star
from vitalcube.session import checkpointed, new_work_dir
from vitalcube.sources import tables

# Source order of the survey extract: arrival time, then record number.
SOURCE_ORDER = ("loaded_at", "response_id")


def survey(spark: SparkSession, root: str) -> DataFrame:
    return tables.survey_responses(spark, root)


def typed(spark: SparkSession, root: str, keep=("response_id",)) -> DataFrame:
    """The survey typed: codes to bigint, measures to double, NaN to NULL."""
    return clean.typed_survey(survey(spark, root), keep)


def select_lr_features(spark: SparkSession, root: str) -> DataFrame:
    """The 12 logistic-regression features and the target, values as stored."""
    return clean.select_features(survey(spark, root), presets.LR_FEATURES, presets.TARGET)


def typed_survey(spark: SparkSession, root: str) -> DataFrame:
    """response_id and the 22 survey columns typed (fractional codes fail the job)."""
    return typed(spark, root)


def _write_and_report(spark: SparkSession, df: DataFrame, report, label: str) -> DataFrame:
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    clean.log_drop_report(report, label)
    return spark.read.parquet(path)


def complete_survey_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows with all 22 survey columns present; the dropped count is logged once
    the kept rows are written."""
    kept, report = clean.drop_incomplete(typed(spark, root), list(presets.SURVEY_COLUMNS))
    return _write_and_report(spark, kept, report, "complete-survey")


def measure_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Exact 0.01 / 0.99 quantiles of BMI, MentHlth and PhysHlth."""
    return clean.quantile_bounds(typed(spark, root), list(presets.MEASURES))


def approx_measure_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based 0.01 / 0.99 quantiles for extracts too large for exact ones."""
    return clean.approx_quantile_bounds(typed(spark, root), list(presets.MEASURES))


def stored_clip_bounds(spark: SparkSession, root: str, model_id: str = presets.FOREST_MODEL_ID) -> dict:
    """The (low, high) clip bounds stored for a model's measures; a null or NaN bound is open."""
    params = tables.model_params(spark, root).filter((F.col("model_id") == model_id) & F.col("feature").isin(list(presets.MEASURES)))
    sides = [F.nanvl(c, F.lit(None)).alias(c) for c in ("clip_low", "clip_high")]
    return {r.feature: (r.clip_low, r.clip_high) for r in params.dropDuplicates(["feature"]).select("feature", *sides).collect()}


def clip_to_stored_bounds(spark: SparkSession, root: str, model_id: str = presets.FOREST_MODEL_ID) -> DataFrame:
    """Measures clipped to the stored clip bounds of a model's parameter rows."""
    measures = typed(spark, root).select("response_id", *presets.MEASURES)
    return clean.winsorize(measures, stored_clip_bounds(spark, root, model_id))


def cleaned_survey(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse cleaning step: coerce, clip with bounds fitted on all rows, drop
    incomplete rows; written, with the dropped count logged."""
    cleaned, report, _ = clean.clean_for_warehouse(survey(spark, root))
    return _write_and_report(spark, cleaned, report, "clean-survey")


def survey_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """row_id 0..n-1 in source order (loaded_at, response_id), every row kept."""
    return star.assign_row_id(survey(spark, root).select(*SOURCE_ORDER), SOURCE_ORDER).select("row_id", "response_id")


def _typed_with_row_ids(spark: SparkSession, root: str) -> DataFrame:
    src = survey(spark, root)
    typed_rows = clean.coerce_types(src, keep=list(SOURCE_ORDER))
    return star.assign_row_id(typed_rows, SOURCE_ORDER)


def demographic_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (Age, Sex, Education, Income) keyed in order of first appearance."""
    key, attrs = presets.STAR_DIMENSIONS["dim_demographic"]
    return star.build_dimension(_typed_with_row_ids(spark, root), attrs, key)


def survey_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the uncleaned survey: PatientID = row id, five surrogate keys
    (NULL matching NULL), BMI and the target.

    The numbered rows and the five dimensions are staged as Parquet in the shared
    folder, so the six reads of the numbered rows share one computation and survive
    the loss of an executor."""
    staged = new_work_dir(spark, "survey-fact")
    _typed_with_row_ids(spark, root).withColumnRenamed("row_id", presets.FACT_ID).write.parquet(f"{staged}/rows")
    rows = spark.read.parquet(f"{staged}/rows")
    dims = {}
    for name, (key, attrs) in presets.STAR_DIMENSIONS.items():
        star.build_dimension(rows, attrs, key, row_id=presets.FACT_ID).write.parquet(f"{staged}/{name}")
        dims[name] = (spark.read.parquet(f"{staged}/{name}"), key, attrs)
    return star.build_fact(rows, dims)


def survey_cube(spark: SparkSession, root: str, min_support: int = presets.CUBE_SUPPORT) -> DataFrame:
    """Iceberg cube over Age, Sex, Smoker, HighBP."""
    return cube.iceberg_cube(typed(spark, root), presets.CUBE_DIMENSIONS, presets.TARGET, min_support)


def wide_survey_cube(spark: SparkSession, root: str, min_support: int = presets.CUBE_SUPPORT) -> DataFrame:
    """Iceberg cube over ten dimensions, refined only where support allows."""
    return cube.iceberg_cube_pruned(typed(spark, root), presets.WIDE_CUBE_DIMENSIONS, presets.TARGET, min_support)


def survey_total(spark: SparkSession, root: str, min_support: int = presets.CUBE_SUPPORT) -> DataFrame:
    """The grand-total cell, if it reaches support."""
    return cube.iceberg_total(typed(spark, root), presets.TARGET, min_support)


def survey_cube_top(spark: SparkSession, root: str, min_support: int = presets.CUBE_SUPPORT) -> DataFrame:
    """Top 10 cube cells by rate, then support."""
    return cube.top_cells(survey_cube(spark, root, min_support), presets.CUBE_DIMENSIONS, presets.CUBE_TOP_N)


def survey_groups(spark: SparkSession, root: str, min_support: int = presets.GROUP_SUPPORT) -> DataFrame:
    """Finest (Age, HighBP, HighChol, Smoker) groups with at least 2000 rows."""
    return cube.iceberg_groups(typed(spark, root), presets.GROUP_DIMENSIONS, presets.TARGET, min_support)


def cube_change_by_year(spark: SparkSession, root: str, years: tuple[int, int] = (2015, 2016), min_support: int = presets.CUBE_SUPPORT) -> DataFrame:
    """How each cube cell's size and positive rate changed between two years of interviews."""
    rows = typed(spark, root, keep=("interview_date",))
    return cube.cube_change(rows, presets.CUBE_DIMENSIONS, {str(y): in_year("interview_date", y) for y in years}, presets.TARGET, min_support)


def state_cube_top(spark: SparkSession, root: str, min_support: int = presets.STATE_CUBE_SUPPORT, top: int = presets.CUBE_TOP_N) -> DataFrame:
    """The top cells of each state by positive rate, beside the state's number of rows."""
    dims = [c for c in presets.STATE_CUBE_DIMENSIONS if c != "state_code"]
    cells = checkpointed(state_cube(spark, root, min_support).filter("not state_code <=> 'ALL'"))
    whole = cells.filter(" and ".join(f"{c} <=> 'ALL'" for c in dims)).select(F.col("state_code").alias("_state"), F.col("support").alias("state_support"))
    order = Window.partitionBy("state_code").orderBy(F.desc_nulls_last("diabetes_rate"), F.desc("support"), *[F.asc_nulls_first(c) for c in dims])
    ranked = cells.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(whole, F.col("state_code").eqNullSafe(F.col("_state"))).select(
        "state_code", "rank", *dims, "support", "positive_count", "diabetes_rate", "state_support")


def state_cube(spark: SparkSession, root: str, min_support: int = presets.STATE_CUBE_SUPPORT) -> DataFrame:
    """Iceberg cube with the interview state as a dimension."""
    rows = typed(spark, root, keep=("response_id", "state_code"))
    return cube.iceberg_cube(rows, presets.STATE_CUBE_DIMENSIONS, presets.TARGET, min_support)
