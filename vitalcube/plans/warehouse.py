"""Warehouse jobs: load the star from the survey extract, check and flatten it, cube
it, split it for modelling, train and evaluate both classifiers, compare cube groups
with predictions, and assess intake forms with the stored forest."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.functions.scoring import prepared_measure, stored_params
from vitalcube.operators import clean, cube, metrics, models, rules, split, star
from vitalcube.operators.features import MedianImputer, QuantileClipper, StandardScaler
from vitalcube.plans.evaluation import stored_threshold
from vitalcube.plans.intake import RULE_OUTPUT
from vitalcube.plans.training import FOREST_DEPTH, FOREST_TREES
from vitalcube.session import new_work_dir, side_by_side
from vitalcube.sources import tables, warehouse

log = logging.getLogger(__name__)

SOURCE_ORDER = ("loaded_at", "response_id")


# ---------------------------------------------------------------- load the star

def star_etl(
    spark: SparkSession,
    root: str,
    warehouse_root: str | None = None,
    preprocess: bool = True,
    apply_winsorize: bool = True,
    low_q: float = presets.WINSOR_LOW,
    high_q: float = presets.WINSOR_HIGH,
) -> DataFrame:
    """Clean the survey extract and load it as a star (see :func:`load_star`).

    PatientID is the row's 0-based position in source order (loaded_at, response_id),
    assigned before rows are dropped.
    """
    src = tables.survey_responses(spark, root)
    clean.require_columns(src, presets.SURVEY_COLUMNS)
    with_id = star.assign_row_id(src.select(*SOURCE_ORDER, *presets.SURVEY_COLUMNS), SOURCE_ORDER, presets.FACT_ID)
    return load_star(with_id, warehouse_root, preprocess, apply_winsorize, low_q, high_q)


def load_star(
    survey: DataFrame, warehouse_root: str | None = None, preprocess: bool = True, apply_winsorize: bool = True,
    low_q: float = presets.WINSOR_LOW, high_q: float = presets.WINSOR_HIGH,
) -> DataFrame:
    """Clean ``survey`` (PatientID and the survey columns) and load it as five dimensions and a fact.

    Measures are clipped to their ``low_q`` and ``high_q`` quantiles over all rows, then incomplete
    rows are dropped and counted.  The new load replaces any earlier one under ``warehouse_root`` for
    readers; nothing is deleted.  Dimension keys are dense from 0 in order of first appearance.
    Returns the stored star joined back, one row per kept input row.
    """
    spark = survey.sparkSession
    target = warehouse_root or new_work_dir(spark, "warehouse")
    out = warehouse.new_load_dir(target)
    cleaned, report, bounds = clean.clean_for_warehouse(
        survey, keep=(presets.FACT_ID,), apply_winsorize=preprocess and apply_winsorize, low_q=low_q, high_q=high_q, drop_missing=preprocess)
    # Staged once, so that the five dimensions and the fact read a short plan.
    staged = new_work_dir(spark, "cleaned-survey")
    cleaned.write.parquet(staged)
    counts = clean.log_drop_report(report, "star load")
    log.warning("star load: clip bounds %s", bounds)
    rows = spark.read.parquet(staged)

    def load_dimension(name: str) -> tuple:
        key, attrs = presets.STAR_DIMENSIONS[name]
        warehouse.write_table(star.build_dimension(rows, attrs, key, row_id=presets.FACT_ID), out, name)
        return spark.read.parquet(warehouse.star_path(out, name)), key, attrs

    dims = dict(zip(presets.STAR_DIMENSIONS, side_by_side(load_dimension, presets.STAR_DIMENSIONS), strict=True))
    warehouse.write_table(star.build_fact(rows, dims), out, presets.FACT_TABLE)
    write_report(spark, f"{out}/_load_report", {"dropped": counts.get("dropped"), "rows": counts.get("rows"), "bounds": bounds})
    warehouse.commit_load(spark, out, replaces=warehouse.committed_loads(spark, target))
    return star.flatten_star(*warehouse.read_star(spark, target, require_rows=False)).select(presets.FACT_ID, *presets.SURVEY_COLUMNS)


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Store a small JSON report (one row) beside a job's outputs."""
    spark.createDataFrame([(json.dumps(report, default=str),)], "report string").coalesce(1).write.text(path)


# ---------------------------------------------------------------- read the star

def flatten_stored_star(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact inner-joined to its five dimensions, as stored."""
    fact, dims = warehouse.read_star(spark, root, require_rows=False)
    return star.flatten_star(fact, dims)


def stored_star_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate primary keys per stored table and orphan foreign keys per dimension."""
    fact, dims = warehouse.read_star(spark, root, require_rows=False)
    return star.star_integrity(fact, presets.FACT_TABLE, presets.FACT_ID, dims)


def warehouse_cube(spark: SparkSession, root: str, dimensions: Sequence[str], min_support: int) -> DataFrame:
    """The iceberg cube over the flattened star; fails if a star table is missing or empty."""
    known = {a for _, attributes in presets.STAR_DIMENSIONS.values() for a in attributes}
    unknown = [d for d in dimensions if d not in known]
    if not dimensions or unknown:
        raise ValueError(f"unknown dimensions: {', '.join(unknown)}" if unknown else "no dimensions given")
    fact, dims = warehouse.read_star(spark, root)
    return cube.iceberg_cube(star.flatten_star(fact, dims, attributes=dimensions), dimensions, presets.TARGET, min_support)


def save_warehouse_cube(
    spark: SparkSession, root: str, table: str, dimensions: Sequence[str] = presets.CUBE_DIMENSIONS, min_support: int = presets.CUBE_SUPPORT,
) -> DataFrame:
    """Save the cube under the path ``table`` and return what readers find there.

    The cube is a new version that replaces older ones for readers once it is whole.  After a
    failure they still find the earlier cube.
    """
    cells = warehouse_cube(spark, root, dimensions, min_support)
    load = warehouse.new_load_dir(table)
    warehouse.write_table(cells, load, "cube")
    warehouse.commit_load(spark, load)
    return saved_cube(spark, table)


def saved_cube(spark: SparkSession, table: str) -> DataFrame:
    """The latest cube saved under the path ``table``."""
    return warehouse.read_star_table(spark, warehouse.current_root(spark, table), "cube", require_rows=False, loads=())


def warehouse_cube_top(
    spark: SparkSession, root: str, min_support: int = presets.CUBE_SUPPORT, top: int = presets.CUBE_TOP_N,
    save_path: str | None = None, dimensions: Sequence[str] = presets.CUBE_DIMENSIONS,
) -> DataFrame:
    """Top cells of the iceberg cube over the flattened star; with ``save_path`` the whole
    cube is saved there first."""
    cells = save_warehouse_cube(spark, root, save_path, dimensions, min_support) if save_path else warehouse_cube(
        spark, root, dimensions, min_support)
    return cube.top_cells(cells, dimensions, top)


# ---------------------------------------------------------------- split

SPLIT_COLUMNS = (presets.FACT_ID, *presets.RF_FEATURES, presets.TARGET)


def split_flattened(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Stratified 80/20 split (seed 42) of the flattened star, stored as Parquet and
    CSV (with header), plus the LR and RF feature sets cut from the same split.

    Rows with a NULL label are set aside and counted.  The split is written once
    (partitioned by ``split``) and every other output reads that table.
    """
    flat = flatten_stored_star(spark, root).select(*SPLIT_COLUMNS)
    unlabelled = flat.filter(F.col(presets.TARGET).isNull()).count()
    log.warning("split: %s rows set aside for a missing label", unlabelled)
    assigned, info = split.stratified_split(
        flat, presets.TARGET, tie_cols=list(SPLIT_COLUMNS), test_fraction=presets.TEST_FRACTION, seed=presets.SEED
    )
    log.warning("split: class counts %s, test quotas %s", info["class_counts"], info["quotas"])
    base = f"{out_dir}/split"
    assigned.write.partitionBy("split").parquet(f"{base}/parquet")
    stored = spark.read.parquet(f"{base}/parquet")
    sets = {"lr": stored.select("split", *presets.LR_FEATURES, presets.TARGET), "rf": stored.select("split", *presets.RF_FEATURES, presets.TARGET)}
    side_by_side(lambda table: table[1].write.partitionBy("split").option("header", True).csv(f"{base}/{table[0]}csv"),
                 [("", stored), *((f"{name}_", rows) for name, rows in sets.items())])
    side_by_side(lambda name: sets[name].write.partitionBy("split").parquet(f"{base}/{name}_parquet"), sets)
    write_report(spark, f"{base}/_split_report", {
        "set_aside_null_label": unlabelled,
        "class_counts": {str(k): v for k, v in info["class_counts"].items()},
        "test_quotas": {str(k): v for k, v in info["quotas"].items()},
    })
    return stored


def warehouse_split(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """(PatientID, Diabetes_binary, split) per labelled flattened row."""
    stored = split_flattened(spark, root, out_dir or new_work_dir(spark, "split"))
    return stored.select(presets.FACT_ID, presets.TARGET, "split")


def warehouse_model_sets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The split star with its measures prepared for both models, with statistics of the train rows.

    ``lr_`` measures are scaled; ``rf_`` ones have medians for missing values and are clipped.
    Also written: each model's train and test set as CSV, the fitted preparation, and the train
    rows' statistics before and after it.
    """
    out = out_dir or new_work_dir(spark, "model-sets")
    stored, measures = split_flattened(spark, root, out), list(presets.DEFAULT_MEASURES)
    train = stored.filter("split = 'train'")
    scaler, imputer = StandardScaler(measures).fit(train), MedianImputer(measures).fit(train)
    clipper = QuantileClipper(measures).fit(imputer.transform(train))
    prepare = {"logistic": PipelineModel([scaler]), "forest": PipelineModel([imputer, clipper])}
    for name, features in (("logistic", presets.LR_FEATURES), ("forest", presets.RF_FEATURES)):
        prepare[name].write().save(f"{out}/preparation/{name}")
        ready = prepare[name].transform(stored).select("split", *features, presets.TARGET)
        ready.write.partitionBy("split").option("header", True).csv(f"{out}/sets/{name}_csv")
    scaled = prepare["logistic"].transform(stored.withColumns({f"raw_{c}": F.col(c) for c in measures}))
    renamed = scaled.withColumnsRenamed({c: f"lr_{c}" for c in measures}).withColumns({c: F.col(f"raw_{c}") for c in measures})
    both = prepare["forest"].transform(renamed).withColumnsRenamed({c: f"rf_{c}" for c in measures})
    forms = [f"{form}_{c}" for form in ("raw", "lr", "rf") for c in measures]
    statistics = both.filter("split = 'train'").agg(*[
        F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_pop(c).alias("std"), F.min(c).alias("min"), F.max(c).alias("max")).alias(c)
        for c in forms])
    statistics.write.json(f"{out}/sets/train_statistics")
    return both.select(presets.FACT_ID, presets.TARGET, "split", *forms[len(measures):])


# ---------------------------------------------------------------- train and evaluate

@dataclass
class TrainedModels:
    split: DataFrame
    logistic_path: str
    forest_path: str
    operating_points_path: str
    scores_path: str  # a table of scored test rows for each model


def train_warehouse_models(
    spark: SparkSession, root: str, out_dir: str, n_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH,
    which: tuple[str, ...] = ("logistic", "forest"),
) -> tuple[TrainedModels, DataFrame]:
    """Split the star, fit the chosen models on train rows (every statistic from train
    rows only), store them with their preprocessing, and evaluate on test rows.

    Returns the stored artefacts and one row per model: accuracy, precision, recall
    and F1 at probability > 0.5, exact ROC AUC and the Youden threshold (also stored
    as the model's operating point).
    """
    stored = split_flattened(spark, root, out_dir)
    train = stored.filter(F.col("split") == "train")
    test = stored.filter(F.col("split") == "test")
    paths = {"logistic": f"{out_dir}/models/logistic", "forest": f"{out_dir}/models/forest"}
    fit = {"logistic": lambda: models.train_logistic(train), "forest": lambda: models.train_forest(train, n_trees=n_trees, max_depth=max_depth)}

    def trained(name: str) -> tuple[tuple, dict]:
        model = models.save_and_reload(fit[name](), paths[name])
        # Scored once; the metrics and all later comparisons read the stored scores.
        models.positive_probability(model, test).write.parquet(f"{out_dir}/scored/{name}")
        scored = metrics.scored_rows(spark.read.parquet(f"{out_dir}/scored/{name}"), presets.TARGET, "probability")
        cls = metrics.classification_metrics(scored, (F.col("score") > 0.5).cast("long")).collect()[0]
        curve = metrics.curve_points(scored)
        auc = metrics.roc_auc(scored, points=curve).collect()[0]["roc_auc"]
        youden = metrics.best_threshold_youden(scored, curve).collect()[0]
        return (name, cls["accuracy"], cls["precision"], cls["recall"], cls["f1"], auc, youden["threshold"]), {"model": name, **youden.asDict()}

    # The many short jobs of one model run beside the long ones of the other.
    done = side_by_side(trained, [name for name in fit if name in which])
    rows, points = [row for row, _ in done], [point for _, point in done]
    ops_path = f"{out_dir}/operating_points"
    spark.createDataFrame(
        [(p["model"], p["criterion"], p["threshold"], p["tpr"], p["fpr"], p["youden_j"], p["precision"], p["recall"],
          p["f1"], p["pred_positive_rate"]) for p in points],
        "model string, criterion string, threshold double, tpr double, fpr double, youden_j double, "
        "precision double, recall double, f1 double, pred_positive_rate double",
    ).write.json(ops_path)
    report = spark.createDataFrame(
        rows, "model string, accuracy double, precision double, recall double, f1 double, roc_auc double, threshold double"
    )
    return TrainedModels(stored, paths["logistic"], paths["forest"], ops_path, f"{out_dir}/scored"), report


def warehouse_train_and_evaluate(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train and evaluate both classifiers on the stored star (see
    :func:`train_warehouse_models`)."""
    _, report = train_warehouse_models(spark, root, out_dir or new_work_dir(spark, "models"))
    return report


def read_operating_points(spark: SparkSession, path: str, default: float = presets.DEFAULT_THRESHOLD) -> DataFrame:
    """Stored operating points; a missing store yields the default threshold."""
    try:
        return spark.read.json(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([("*", "default", default)], "model string, criterion string, threshold double")


def warehouse_cube_vs_forest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Top 10 support-2000 groups of the whole flattened star beside the forest's
    test-set statistics for the same groups; both tables are also written as CSV."""
    out = out_dir or new_work_dir(spark, "compare")
    trained, _ = train_warehouse_models(spark, root, out, which=("forest",))
    flat = flatten_stored_star(spark, root)
    groups = cube.iceberg_groups(flat, presets.GROUP_DIMENSIONS, presets.TARGET, presets.GROUP_SUPPORT)
    top = cube.top_cells(groups, presets.GROUP_DIMENSIONS, presets.CUBE_TOP_N)
    scored = spark.read.parquet(f"{trained.scores_path}/forest")
    stats = cube.group_prediction_stats(scored, presets.GROUP_DIMENSIONS, presets.TARGET, "probability", 0.5)
    joined = cube.cube_vs_model(top, stats, presets.GROUP_DIMENSIONS)
    top.write.option("header", True).csv(f"{out}/reports/top_groups_csv")
    stored = spark.read.parquet(_write_parquet(joined, f"{out}/reports/cube_vs_forest")).orderBy("rank")
    stored.write.option("header", True).csv(f"{out}/reports/cube_vs_forest_csv")
    return stored


def warehouse_models_by_group(
    spark: SparkSession, root: str, out_dir: str | None = None, dimensions: Sequence[str] = presets.GROUP_DIMENSIONS,
    min_support: int = presets.GROUP_SUPPORT, top: int | None = None, which: Sequence[str] = ("logistic", "forest"),
    threshold: float | None = None,
) -> DataFrame:
    """Each large group of the flattened star beside both stored models' test-set predictions.

    Models and thresholds are read back from storage: a missing model fails the job, a missing
    threshold counts as 0.5, and ``threshold`` replaces the stored ones.  ``top`` keeps the
    groups with the highest rates.  Groups and comparison are also written as CSV.
    """
    out = out_dir or new_work_dir(spark, "models-by-group")
    trained, _ = train_warehouse_models(spark, root, out, which=tuple(which))
    groups = cube.iceberg_groups(flatten_stored_star(spark, root), dimensions, presets.TARGET, min_support)
    if top:
        groups = cube.top_cells(groups, dimensions, top).drop("rank")
    groups = spark.read.parquet(_write_parquet(groups, f"{out}/reports/groups"))
    points = {p["model"]: p["threshold"] for p in read_operating_points(spark, trained.operating_points_path).collect()}
    test = trained.split.filter(F.col("split") == "test")
    parts = []
    for name, path in (("logistic", trained.logistic_path), ("forest", trained.forest_path)):
        if name not in which:
            continue
        cut = threshold if threshold is not None else points.get(name, presets.DEFAULT_THRESHOLD)
        scored = models.positive_probability(PipelineModel.load(path), test).filter("probability is not null")
        # Stored, as joining them looks at their number first, and scoring takes long.
        stats = spark.read.parquet(_write_parquet(
            cube.group_prediction_stats(scored, dimensions, presets.TARGET, "probability", cut), f"{out}/reports/predictions/{name}"))
        parts.append(cube.beside_predictions(groups, stats, dimensions).select(
            *dimensions, F.lit(name).alias("model"), "support", "diabetes_rate", F.lit(float(cut)).alias("threshold"),
            F.coalesce("n", F.lit(0)).alias("n"), "actual_rate", "pred_proba_mean", "pred_label_rate"))
    compared = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    compared = spark.read.parquet(_write_parquet(compared, f"{out}/reports/models_by_group"))
    groups.write.option("header", True).csv(f"{out}/reports/groups_csv")
    compared.write.option("header", True).csv(f"{out}/reports/models_by_group_csv")
    return compared


def _write_parquet(df: DataFrame, path: str) -> str:
    df.write.parquet(path)
    return path


def warehouse_evaluation_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Reload both stored models, score the test split and report, side by side,
    metrics, confusion matrices, ROC and precision-recall curves and the forest's
    importances, as one long table (model, section, item, x, y)."""
    out = out_dir or new_work_dir(spark, "evaluation")
    trained, _ = train_warehouse_models(spark, root, out)
    test = trained.split.filter(F.col("split") == "test")
    parts, cached = [], []
    for name, path in (("logistic", trained.logistic_path), ("forest", trained.forest_path)):
        model = PipelineModel.load(path)
        scored = metrics.scored_rows(models.positive_probability(model, test), presets.TARGET, "probability")
        scored = scored.persist()
        cached.append(scored)
        predicted = (F.col("score") > 0.5).cast("long")
        cls = metrics.classification_metrics(scored, predicted)
        names = ["accuracy", "precision", "recall", "f1"]
        parts.append(cls.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("item"), F.col(n).cast("double").alias("x")) for n in names
        ])).alias("m")).select(F.lit(name).alias("model"), F.lit("metric").alias("section"), "m.item", "m.x",
                               F.lit(None).cast("double").alias("y")))
        curve = metrics.curve_points(scored)
        auc = metrics.roc_auc(scored, points=curve)
        parts.append(auc.select(F.lit(name).alias("model"), F.lit("metric").alias("section"), F.lit("roc_auc").alias("item"),
                                F.col("roc_auc").alias("x"), F.lit(None).cast("double").alias("y")))
        cm = metrics.confusion_matrix(scored, predicted)
        parts.append(cm.select(F.lit(name).alias("model"), F.lit("confusion").alias("section"),
                               F.concat_ws("/", "actual", "predicted").alias("item"), F.col("n").cast("double").alias("x"),
                               F.lit(None).cast("double").alias("y")))
        roc = metrics.roc_curve(scored, curve)
        parts.append(roc.select(F.lit(name).alias("model"), F.lit("roc").alias("section"),
                                F.col("threshold").cast("string").alias("item"), F.col("fpr").alias("x"), F.col("tpr").alias("y")))
        pr = metrics.pr_curve(scored, curve)
        parts.append(pr.select(F.lit(name).alias("model"), F.lit("precision_recall").alias("section"),
                               F.col("threshold").cast("string").alias("item"), F.col("recall").alias("x"),
                               F.col("precision").alias("y")))
        if name == "forest":
            imp = models.forest_importances(model)
            parts.append(spark.createDataFrame(
                [(name, "importance", f, float(v), None) for f, v in imp],
                "model string, section string, item string, x double, y double",
            ))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    path = _write_parquet(out_df, f"{out}/report")
    for frame in cached:
        frame.unpersist()
    return spark.read.parquet(path)


# ---------------------------------------------------------------- assess intake

def assess_intake_forms(
    spark: SparkSession, root: str, forest_path: str | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Assess every distinct intake submission: rules, plus the warehouse forest's
    probability on features prepared with the stored rf_2016a impute values and clip
    bounds, labelled at the stored forest threshold.  Invalid forms get no probability.
    """
    out = out_dir or new_work_dir(spark, "assess")
    if forest_path is None:
        trained, _ = train_warehouse_models(spark, root, out, which=("forest",))
        forest_path = trained.forest_path
    forest = models.scoring_stages(PipelineModel.load(forest_path))
    params = stored_params(tables.model_params(spark, root), presets.FOREST_MODEL_ID)
    threshold = stored_threshold(spark, root, presets.FOREST_MODEL_ID)
    assessed = rules.assess(rules.distinct_submissions(tables.intake_submissions(spark, root)))
    # Spark resolves names case-insensitively, so the derived ``bmi`` is set aside
    # before the model's ``BMI`` input is built.
    features = assessed.withColumnRenamed("bmi", "_vc_derived_bmi").withColumns({
        "Age": F.col("age_band").cast("double"),
        "BMI": F.col("_vc_derived_bmi"),
    })
    features = features.withColumns({
        m: prepared_measure(m, params[m]) for m in presets.MEASURES if m in params
    })
    scored = models.positive_probability(forest, features)
    p = F.when(F.col("is_valid"), F.col("probability"))
    result = scored.select(
        "submission_id", "is_valid", "age_band", F.col("_vc_derived_bmi").alias("bmi"), "body_score", "cardio_score",
        "lifestyle_score", "risk_findings", "protective_findings", F.lit(threshold).alias("threshold"),
        p.alias("probability"), (p >= F.lit(threshold)).alias("at_risk"),
    )
    return spark.read.parquet(_write_parquet(result, f"{out}/assessments"))


__all__ = [
    "star_etl", "flatten_stored_star", "stored_star_integrity", "warehouse_cube_top", "save_warehouse_cube", "saved_cube", "warehouse_split", "warehouse_model_sets",
    "warehouse_train_and_evaluate", "warehouse_cube_vs_forest", "warehouse_models_by_group", "warehouse_evaluation_report",
    "assess_intake_forms", "RULE_OUTPUT",
]
