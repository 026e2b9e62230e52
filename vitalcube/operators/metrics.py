"""Evaluation of (label, score) tables: metrics, curves, AUC and threshold search.

Curves are built from per-score counts (one row per distinct score) and running
totals over a range-partitioned order, so no step needs all rows, or all scores, in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalcube.operators.ordering import join_values, running_totals
from vitalcube.session import checkpointed

INF = float("inf")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, and 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def scored_rows(df: DataFrame, label: str, score: str) -> DataFrame:
    """Rows with both a label and a score, as (label bigint, score double)."""
    y = F.col(label).cast("double")
    return df.select(
        F.when(~F.isnan(y), y).cast("long").alias("label"), F.col(score).cast("double").alias("score"), *[
            c for c in df.columns if c not in (label, score)
        ]
    ).filter(F.col("label").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score"))


def confusion_counts(df: DataFrame, predicted: Column, group_cols: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn per group of a frame with ``label`` and a 0/1 prediction."""
    y = F.col("label")
    return df.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (predicted == 1)).alias("tp"),
        F.count_if((y == 0) & (predicted == 1)).alias("fp"),
        F.count_if((y == 1) & (predicted == 0)).alias("fn"),
        F.count_if((y == 0) & (predicted == 0)).alias("tn"),
    )


def metric_columns() -> list[Column]:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return [
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"),
    ]


def classification_metrics(df: DataFrame, predicted: Column, group_cols: Sequence[str] = ()) -> DataFrame:
    """Confusion counts plus accuracy and the positive class's precision, recall and F1
    (a zero denominator gives 0).  ``df`` holds ``label``."""
    counts = confusion_counts(df, predicted, group_cols)
    return counts.select(*group_cols, "tp", "fp", "fn", "tn", *metric_columns())


def confusion_matrix(df: DataFrame, predicted: Column) -> DataFrame:
    """Four rows (actual, predicted, n), zero cells included."""
    counts = confusion_counts(df, predicted)
    return counts.select(F.explode(F.array(
        F.struct(F.lit(0).cast("long").alias("actual"), F.lit(0).cast("long").alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).cast("long").alias("actual"), F.lit(1).cast("long").alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).cast("long").alias("actual"), F.lit(0).cast("long").alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).cast("long").alias("actual"), F.lit(1).cast("long").alias("predicted"), F.col("tp").alias("n")),
    )).alias("c")).select("c.*")


def _groups(group_cols: Sequence[str]) -> list[str]:
    return list(group_cols) if group_cols else ["_vc_all"]


def score_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per (group, distinct score), partially aggregated."""
    g = _groups(group_cols)
    base = df if group_cols else df.withColumn("_vc_all", F.lit(0))
    return base.groupBy(*g, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def curve_points(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct score t: tp and fp (rows with score >= t), pos and neg at
    t, and the group's totals P and N.

    The per-score counts are checkpointed to the shared folder: they are far smaller
    than the scored rows, every later step reads them several times, and the cut keeps
    the scoring expression out of the downstream plans.
    """
    counts = checkpointed(score_counts(df, group_cols))
    cum = running_totals(counts, "score", ["pos", "neg"], partition_cols=list(group_cols), descending=True)
    g = _groups(group_cols)
    if group_cols:
        totals = counts.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
        cum = join_values(cum, totals, g)
    else:
        row = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).collect()[0]
        cum = cum.withColumns({"P": F.lit(row["P"] or 0).cast("long"), "N": F.lit(row["N"] or 0).cast("long")})
    return cum.select(
        *g, "score", "pos", "neg", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"), "P", "N"
    )


def roc_curve(df: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """(threshold, tp, fp, tpr, fpr) at +infinity and at every distinct score, with
    points on straight segments kept.

    Here and below, ``points`` are the :func:`curve_points` of ``df`` if these are at hand.
    """
    pts = points or curve_points(df)
    totals = pts.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in ("P", "N")])
    top = totals.select(
        F.lit(INF).alias("threshold"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"), "P", "N"
    )
    rows = pts.select(F.col("score").alias("threshold"), "tp", "fp", "P", "N").unionByName(top)
    return rows.select(
        "threshold", "tp", "fp",
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
    )


def pr_curve(df: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """(threshold, tp, fp, precision, recall, average_precision) at every distinct score;
    average precision is the sum of recall steps times precision."""
    pts = points or curve_points(df)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("P"))
    step = F.try_divide(F.col("pos").cast("double"), F.col("P")) * precision
    ap = pts.agg(F.sum(step)).collect()[0][0]
    return pts.select(
        F.col("score").alias("threshold"), "tp", "fp", precision.alias("precision"), recall.alias("recall"),
        F.lit(ap).cast("double").alias("average_precision"),
    )


def roc_auc(df: DataFrame, group_cols: Sequence[str] = (), points: DataFrame | None = None) -> DataFrame:
    """Exact ROC AUC per group (ties count half) with its positives and negatives;
    NULL when a class is absent.

    AUC = sum over scores t of pos_t * (negatives below t + neg_t / 2) / (P * N), with
    negatives below t = N - fp(t).
    """
    g = _groups(group_cols)
    pts = points or curve_points(df, group_cols)
    pair = F.col("pos") * (F.col("N") - F.col("fp") + 0.5 * F.col("neg"))
    # Without groups the aggregate gives a row even if nothing is scored.
    keys = g if group_cols else []
    out = pts.groupBy(*keys).agg(
        *[F.coalesce(F.first(c), F.lit(0)).cast("long").alias(name) for c, name in (("P", "positives"), ("N", "negatives"))],
        F.sum(pair).alias("_vc_pairs"),
    ).select(
        *keys, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_vc_pairs") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
    )
    return out


def quality_by_group(df: DataFrame, threshold: float, group_cols: Sequence[str]) -> DataFrame:
    """Per group: confusion counts and metrics at ``score >= threshold``, positives, negatives and exact ROC AUC.

    All come from the counts per distinct score, so the scored rows are read once.
    """
    on = F.col("score") >= threshold
    pair = F.col("pos") * (F.col("N") - F.col("fp") + 0.5 * F.col("neg"))
    counts = curve_points(df, group_cols).groupBy(*group_cols).agg(
        *[F.sum(F.when(rows, F.col(c)).otherwise(0)).alias(name)
          for name, c, rows in (("tp", "pos", on), ("fp", "neg", on), ("fn", "pos", ~on), ("tn", "neg", ~on))],
        F.first("P").alias("positives"), F.first("N").alias("negatives"), F.sum(pair).alias("_vc_pairs"))
    auc = F.try_divide(F.col("_vc_pairs"), F.col("positives") * F.col("negatives"))
    return counts.select(*group_cols, "tp", "fp", "fn", "tn", *metric_columns(), "positives", "negatives", auc.alias("roc_auc"))


def f1_grid(points: int = 91, low: float = 0.05, high: float = 0.95) -> list[float]:
    """Thresholds i * ((high - low) / (points - 1)) + low in double arithmetic."""
    step = (high - low) / (points - 1)
    return [i * step + low for i in range(points)]


def _grid_bucket(score: Column, grid: list[float], thresholds: Column) -> Column:
    """Number of thresholds of the ascending ``grid`` that are <= ``score``.

    On an evenly spaced grid the index comes from one division, and the rounding of
    that division is put right with an exact comparison on each side, all in plain
    (code-generated) arithmetic.  Any other grid counts with a lambda.
    """
    k = len(grid)
    step = (grid[-1] - grid[0]) / (k - 1) if k > 1 else 0.0
    even = k > 1 and step > 0 and all(abs(grid[i] - (grid[0] + i * step)) <= 1e-9 * step for i in range(k))
    if not even:
        return F.size(F.filter(thresholds, lambda t: t <= score)).cast("long")
    guess = F.floor((score - F.lit(grid[0])) / F.lit(step))
    i0 = F.least(F.greatest(guess, F.lit(-1)), F.lit(k - 1)).cast("int")
    at = lambda i: F.element_at(thresholds, i + 1)  # 0-based index into the grid
    return (
        F.when((i0 + 1 < k) & (at(i0 + 1) <= score), i0 + 2)
        .when((i0 >= 0) & (at(F.greatest(i0, F.lit(0))) > score), i0)
        .otherwise(i0 + 1)
        .cast("long")
    )


def threshold_sweep(df: DataFrame, grid: Sequence[float]) -> DataFrame:
    """tp, fp, fn, tn at each grid threshold (predicted = score >= t).

    Rows are first reduced to counts per distinct score (checkpointed to the shared
    folder, as for the curves); each distinct score then
    falls in the bucket b = number of grid thresholds <= score, so tp and fp at grid
    point i are the counts of buckets above i.  The per-bucket table has at most
    len(grid) + 1 rows, whatever the data size.
    """
    spark = df.sparkSession
    k = len(grid)
    thresholds = F.array(*[F.lit(float(t)) for t in grid])
    counts = checkpointed(score_counts(df))
    buckets = counts.select(_grid_bucket(F.col("score"), list(grid), thresholds).alias("b"), "pos", "neg")
    every = spark.range(k + 1).select(F.col("id").alias("b"), F.lit(0).cast("long").alias("pos"),
                                      F.lit(0).cast("long").alias("neg"))
    per_bucket = buckets.unionByName(every).groupBy("b").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    # At most len(grid) + 1 rows: a single ordered window over them is fine.
    above = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cum = per_bucket.select(
        (F.col("b") - 1).alias("grid_index"),
        F.sum("pos").over(above).alias("tp"), F.sum("neg").over(above).alias("fp"),
        F.sum("pos").over(everything).alias("P"), F.sum(F.col("pos") + F.col("neg")).over(everything).alias("rows"),
    ).filter(F.col("grid_index") >= 0)
    return cum.select(
        "rows", "P", "grid_index", F.element_at(thresholds, (F.col("grid_index") + 1).cast("int")).alias("threshold"),
        "tp", "fp", (F.col("P") - F.col("tp")).alias("fn"), (F.col("rows") - F.col("P") - F.col("fp")).alias("tn"),
    )


def best_threshold_f1(df: DataFrame, grid: Sequence[float] | None = None) -> DataFrame:
    """The grid point with the greatest F1; the smallest index wins ties.

    Ties are exact: ranking uses 2tp / (2tp + fp + fn), a correctly rounded quotient,
    so equal F1 values compare equal.
    """
    sweep = threshold_sweep(df, grid or f1_grid())
    rank_f1 = _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    best = sweep.orderBy(rank_f1.desc(), F.col("grid_index").asc()).limit(1)
    _, precision, recall, f1 = metric_columns()
    return best.select(
        "grid_index", "threshold", precision, recall, f1,
        _ratio(F.col("tp") + F.col("fp"), F.col("rows")).alias("pred_positive_rate"),
    )


def best_threshold_youden(df: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """The ROC threshold (+infinity or a distinct score) with the greatest TPR - FPR;
    the highest threshold wins ties.  J is compared exactly as tp * N - fp * P in
    decimal arithmetic.  A single-class input gives one row of NULLs."""
    pts = points or curve_points(df)
    cands = pts.select("score", "tp", "fp", "P", "N").unionByName(
        pts.select("P", "N").limit(1).select(
            F.lit(INF).alias("score"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"), "P", "N"
        )
    )
    dec = "decimal(38,0)"
    j_exact = F.col("tp").cast(dec) * F.col("N").cast(dec) - F.col("fp").cast(dec) * F.col("P").cast(dec)
    best = cands.orderBy(j_exact.desc(), F.col("score").desc()).limit(1)
    valid = (F.col("P") > 0) & (F.col("N") > 0)
    tp, fp, P, N = (F.col(c) for c in ("tp", "fp", "P", "N"))
    tpr = tp / P
    fpr = fp / N
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, P)
    fields = {
        "threshold": F.col("score"), "tpr": tpr, "fpr": fpr, "youden_j": tpr - fpr,
        "precision": precision, "recall": recall, "f1": _ratio(2 * precision * recall, precision + recall),
        "pred_positive_rate": _ratio(tp + fp, P + N),
    }
    chosen = best.select(
        F.lit("youden").alias("criterion"),
        *[F.when(valid, v).cast("double").alias(k) for k, v in fields.items()],
    )
    empty = df.sparkSession.createDataFrame(
        [("youden",) + (None,) * 8],
        "criterion string, threshold double, tpr double, fpr double, youden_j double, precision double, "
        "recall double, f1 double, pred_positive_rate double",
    )
    # With no scored rows at all there is no candidate row; fall back to the NULL row.
    return chosen.unionByName(empty).orderBy(F.col("threshold").isNull()).limit(1)
