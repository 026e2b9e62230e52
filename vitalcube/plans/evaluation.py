"""Scoring with the stored logistic models and evaluating their scores: labels,
metrics, curves, AUC, threshold search, model comparison and per-state quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.functions.clean import in_year
from vitalcube.functions.scoring import label_at, logistic_probability, model_ids, stored_params
from vitalcube.operators import clean, cube, metrics
from vitalcube.operators.thresholds import operating_point_lookup
from vitalcube.sources import tables


def scored_survey(
    spark: SparkSession, root: str, model_id: str = presets.LOGISTIC_MODEL_ID, keep=("response_id",)
) -> DataFrame:
    """Typed survey rows with ``probability`` from a stored logistic model."""
    params = stored_params(tables.model_params(spark, root), model_id)
    rows = clean.typed_survey(tables.survey_responses(spark, root), keep)
    return rows.withColumn("probability", logistic_probability(params))


def logistic_scores(spark: SparkSession, root: str) -> DataFrame:
    """response_id, probability and label at 0.5 for every survey row."""
    df = scored_survey(spark, root)
    return df.select("response_id", "probability", label_at(F.col("probability"), 0.5).alias("label"))


def stored_threshold(spark: SparkSession, root: str, model_id: str) -> float:
    """The operating threshold of one model (latest stored Youden value, else 0.5)."""
    row = operating_point_lookup(tables.model_params(spark, root), tables.operating_points(spark, root)).filter(
        F.col("model_id") == model_id
    ).collect()
    return float(row[0]["threshold"]) if row else presets.DEFAULT_THRESHOLD


def logistic_threshold_labels(spark: SparkSession, root: str) -> DataFrame:
    """Logistic scores labelled at the model's stored operating threshold."""
    t = stored_threshold(spark, root, presets.LOGISTIC_MODEL_ID)
    df = scored_survey(spark, root)
    return df.select(
        "response_id", "probability", F.lit(t).alias("threshold"), label_at(F.col("probability"), t).alias("label")
    )


def operating_points_table(spark: SparkSession, root: str) -> DataFrame:
    """Threshold and its source ('stored' or 'default') for every stored model."""
    return operating_point_lookup(tables.model_params(spark, root), tables.operating_points(spark, root))


def _scored(spark: SparkSession, root: str, keep=("response_id",)) -> DataFrame:
    return metrics.scored_rows(scored_survey(spark, root, keep=keep), presets.TARGET, "probability")


def _at_half():
    return (F.col("score") >= 0.5).cast("long")


def logistic_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 at 0.5."""
    return metrics.classification_metrics(_scored(spark, root), _at_half())


def logistic_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Counts by (actual, predicted) at 0.5, zero cells included."""
    return metrics.confusion_matrix(_scored(spark, root), _at_half())


def logistic_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC with positives and negatives."""
    return metrics.roc_auc(_scored(spark, root))


def logistic_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_curve(_scored(spark, root))


def logistic_pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.pr_curve(_scored(spark, root))


def logistic_best_f1(spark: SparkSession, root: str) -> DataFrame:
    return metrics.best_threshold_f1(_scored(spark, root))


def logistic_best_youden(spark: SparkSession, root: str) -> DataFrame:
    return metrics.best_threshold_youden(_scored(spark, root))


def logistic_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """(model, metric, value) for every stored logistic model.

    All models score the same scan: each row is stacked once per model, then the
    metrics and AUC are computed per model group.
    """
    params_df = tables.model_params(spark, root)
    ids = model_ids(params_df, "logistic")
    rows = clean.typed_survey(tables.survey_responses(spark, root), ())
    stacked = rows.select(
        F.col(presets.TARGET),
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("model"), logistic_probability(stored_params(params_df, m)).alias("probability"))
            for m in ids
        ])).alias("m"),
    ).select(presets.TARGET, "m.model", "m.probability")
    scored = metrics.scored_rows(stacked, presets.TARGET, "probability")
    models = spark.createDataFrame([(m,) for m in ids], "model string")
    wide = models.join(metrics.quality_by_group(scored, 0.5, ["model"]), "model", "left")
    # A model without scored rows has ratios of 0, as any zero denominator gives, and no AUC.
    values = {n: F.coalesce(n, F.lit(0.0)) for n in ("accuracy", "precision", "recall", "f1")} | {"roc_auc": F.col("roc_auc")}
    return wide.select("model", F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), v.cast("double").alias("value")) for n, v in values.items()
    ])).alias("x")).select("model", "x.metric", "x.value")


def logistic_metrics_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state: scored rows, positives, accuracy at 0.5 and ROC AUC."""
    states = metrics.quality_by_group(_scored(spark, root, keep=("state_code",)), 0.5, ["state_code"])
    return states.select("state_code", (F.col("positives") + F.col("negatives")).alias("rows"), "positives", "accuracy", "roc_auc")


def logistic_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, actual rate, mean probability and predicted rate per
    (Age, HighBP, HighChol, Smoker) group."""
    df = scored_survey(spark, root)
    return cube.group_prediction_stats(df, presets.GROUP_DIMENSIONS, presets.TARGET, "probability", 0.5)


def top_groups_vs_logistic(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Top 10 support-2000 groups over all rows, with the logistic model's statistics
    on one interview year beside them."""
    df = scored_survey(spark, root, keep=("response_id", "interview_date"))
    groups = cube.iceberg_groups(df, presets.GROUP_DIMENSIONS, presets.TARGET, presets.GROUP_SUPPORT)
    top = cube.top_cells(groups, presets.GROUP_DIMENSIONS, presets.CUBE_TOP_N)
    stats = cube.group_prediction_stats(
        df.filter(in_year("interview_date", year)), presets.GROUP_DIMENSIONS, presets.TARGET, "probability", 0.5
    )
    return cube.cube_vs_model(top, stats, presets.GROUP_DIMENSIONS)
