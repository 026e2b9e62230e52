"""Iceberg cubes, grouped rates and top-N cells.

A cell is a value (or NULL, its own group) for each dimension in a subset, with the
other dimensions rolled up and rendered as ``'ALL'``.  Each cell carries ``support``
(rows), the positive count (sum of non-null labels) and the positive rate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.session import broadcast_if_small, checkpointed

ALL = "ALL"


def _check(df: DataFrame, dims: Sequence[str], measure: str, min_support: int) -> None:
    if min_support <= 0:
        raise ValueError("min_support must be positive")
    missing = [c for c in [*dims, measure] if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {', '.join(missing)}")


def _label(measure: str) -> Column:
    c = F.col(measure).cast("double")
    return F.when(~F.isnan(c), c)


def finest_counts(df: DataFrame, dims: Sequence[str], measure: str) -> DataFrame:
    """Pre-aggregate to the finest grain: rows, non-null labels and label sum per tuple.

    Map-side partial aggregation makes this cheap even when one tuple holds a large
    share of all rows.
    """
    y = _label(measure)
    return df.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("_vc_rows"),
        F.count(y).alias("_vc_labelled"),
        F.sum(y).alias("_vc_sum"),
    )


def _cell_measures(rows: Column, labelled: Column, total: Column, rate_col: str) -> list[Column]:
    return [
        rows.cast("long").alias("support"),
        F.coalesce(total, F.lit(0.0)).cast("double").alias("positive_count"),
        F.try_divide(F.coalesce(total, F.lit(0.0)), labelled).alias(rate_col),
    ]


def iceberg_cube(
    df: DataFrame,
    dims: Sequence[str],
    measure: str = presets.TARGET,
    min_support: int = presets.CUBE_SUPPORT,
    rate_col: str = "diabetes_rate",
) -> DataFrame:
    """Every cell of all 2^d groupings with ``support >= min_support``.

    The raw rows are first reduced to finest-grain counts; ``cube`` then expands only
    that small table, so the 2^d copies never touch raw rows.  Dimension values are
    rendered as text: digits, ``'ALL'`` where rolled up, NULL for the NULL group.
    """
    _check(df, dims, measure, min_support)
    if not dims:
        return iceberg_total(df, measure, min_support, rate_col)
    return cells_of_counts(finest_counts(df, dims, measure), dims, min_support, rate_col)


def cells_of_counts(base: DataFrame, dims: Sequence[str], min_support: int, rate_col: str = "diabetes_rate") -> DataFrame:
    """The cells of :func:`iceberg_cube` from :func:`finest_counts`; tuples may come on several rows."""
    cells = base.cube(*dims).agg(
        *[F.grouping(d).alias(f"_vc_g_{i}") for i, d in enumerate(dims)],
        F.sum("_vc_rows").alias("_vc_rows"),
        F.sum("_vc_labelled").alias("_vc_labelled"),
        F.sum("_vc_sum").alias("_vc_sum"),
    )
    return cells.filter(F.col("_vc_rows") >= min_support).select(
        *[
            F.when(F.col(f"_vc_g_{i}") == 1, F.lit(ALL)).otherwise(F.col(d).cast("string")).alias(d)
            for i, d in enumerate(dims)
        ],
        *_cell_measures(F.col("_vc_rows"), F.col("_vc_labelled"), F.col("_vc_sum"), rate_col),
    )


def iceberg_total(
    df: DataFrame, measure: str = presets.TARGET, min_support: int = presets.CUBE_SUPPORT,
    rate_col: str = "diabetes_rate",
) -> DataFrame:
    """The cube with no dimensions: one grand-total row, or none below support."""
    _check(df, [], measure, min_support)
    y = _label(measure)
    total = df.agg(F.count(F.lit(1)).alias("r"), F.count(y).alias("l"), F.sum(y).alias("s"))
    return total.filter(F.col("r") >= min_support).select(*_cell_measures(F.col("r"), F.col("l"), F.col("s"), rate_col))


def iceberg_cube_pruned(
    df: DataFrame,
    dims: Sequence[str],
    measure: str = presets.TARGET,
    min_support: int = presets.CUBE_SUPPORT,
    rate_col: str = "diabetes_rate",
    checkpoint_every: int = 1,
) -> DataFrame:
    """The iceberg cube for dimension lists too wide to expand every grouping.

    Bottom-up and breadth-first: starting from finest-grain counts, each round decides
    one dimension.  Every frontier row survives with that dimension rolled up (its
    cell's support is unchanged), and a refined copy is kept only where the refined
    cell reaches support — refining never raises support, so nothing below support is
    ever refined.  Rows stay pre-aggregated over the dimensions still to decide, and a
    bit mask keeps NULL apart from rolled up.  Each round is checkpointed to the shared
    folder so the plan stays short.
    """
    _check(df, dims, measure, min_support)
    if not dims:
        return iceberg_total(df, measure, min_support, rate_col)
    base = finest_counts(df, dims, measure)
    total = base.agg(F.sum("_vc_rows").alias("n")).collect()[0]["n"] or 0
    if total < min_support:
        frontier = base.limit(0).withColumn("_vc_mask", F.lit(0).cast("long"))
    else:
        frontier = base.withColumn("_vc_mask", F.lit(0).cast("long"))
    sums = [F.sum(c).alias(c) for c in ("_vc_rows", "_vc_labelled", "_vc_sum")]
    for i, d in enumerate(dims):
        decided = list(dims[: i + 1])
        rest = dims[i + 1:]
        # Rolled-up copy: the dimension becomes NULL with its mask bit clear.
        rolled = frontier.withColumn(d, F.lit(None).cast(df.schema[d].dataType)).groupBy(
            "_vc_mask", *dims
        ).agg(*sums)
        # Refined copy: keep only cells (mask, decided values) that reach support.  Their sums
        # are partially aggregated, so no task sees all tuples of a large cell.
        cells = frontier.groupBy("_vc_mask", *decided).agg(F.sum("_vc_rows").alias("_vc_cell")).filter(
            F.col("_vc_cell") >= min_support).select(*[F.col(c).alias(f"_vc_c_{c}") for c in ("_vc_mask", *decided)])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_vc_c_{c}")) for c in ("_vc_mask", *decided)])
        refined = frontier.join(cells, same, "left_semi").withColumn("_vc_mask", F.col("_vc_mask").bitwiseOR(F.lit(1 << i)))
        # The two copies differ in the round's mask bit, and each is unique per
        # (mask, dimensions), so the union needs no re-aggregation.
        frontier = rolled.unionByName(refined)
        if checkpoint_every and (i + 1) % checkpoint_every == 0 and rest:
            frontier = checkpointed(frontier)
    return frontier.select(
        *[
            F.when(F.col("_vc_mask").bitwiseAND(F.lit(1 << i)) == 0, F.lit(ALL))
            .otherwise(F.col(d).cast("string")).alias(d)
            for i, d in enumerate(dims)
        ],
        *_cell_measures(F.col("_vc_rows"), F.col("_vc_labelled"), F.col("_vc_sum"), rate_col),
    )


def top_cells(
    cells: DataFrame, dims: Sequence[str], n: int = presets.CUBE_TOP_N, rate_col: str = "diabetes_rate",
    support_col: str = "support",
) -> DataFrame:
    """The first ``n`` rows by rate descending (NULL last), support descending, then the
    dimension values ascending (NULL first), with ``rank`` 1..n.

    The top-k is taken with a bounded per-partition heap (``TakeOrderedAndProject``),
    then ranked over at most ``n`` rows.
    """
    order = [F.col(rate_col).desc_nulls_last(), F.col(support_col).desc()] + [
        F.col(d).asc_nulls_first() for d in dims
    ]
    top = cells.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")
    return top.select(rank.alias("rank"), *cells.columns)


def iceberg_groups(
    df: DataFrame,
    dims: Sequence[str],
    measure: str = presets.TARGET,
    min_support: int = presets.GROUP_SUPPORT,
    rate_col: str = "diabetes_rate",
) -> DataFrame:
    """Finest cuboid only: support and rate per tuple (NULL is a value), filtered by
    support.  Dimension columns keep their types."""
    _check(df, dims, measure, min_support)
    y = _label(measure)
    return (
        df.groupBy(*dims)
        .agg(F.count(F.lit(1)).alias("support"), F.avg(y).alias(rate_col))
        .filter(F.col("support") >= min_support)
    )


def group_prediction_stats(
    df: DataFrame,
    dims: Sequence[str],
    label: str = presets.TARGET,
    probability: str = "probability",
    threshold: float = presets.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Per group: rows, actual rate, mean probability and predicted positive rate
    (``probability >= threshold`` over rows with a probability)."""
    y = _label(label)
    p = F.col(probability)
    return df.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("actual_rate"),
        F.avg(p).alias("pred_proba_mean"),
        F.avg(F.when(p.isNotNull(), (p >= F.lit(threshold)).cast("double"))).alias("pred_label_rate"),
    )


def beside_predictions(groups: DataFrame, stats: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Left-join prediction statistics to groups on the group values, NULL matching NULL;
    groups without statistics get NULLs."""
    renamed = stats.select(*[F.col(d).alias(f"_vc_s_{d}") for d in dims], "n", "actual_rate", "pred_proba_mean", "pred_label_rate")
    cond = None
    for d in dims:
        term = groups[d].eqNullSafe(renamed[f"_vc_s_{d}"])
        cond = term if cond is None else cond & term
    joined = groups.join(broadcast_if_small(renamed), cond, "left")
    return joined.select(*groups.columns, "n", "actual_rate", "pred_proba_mean", "pred_label_rate")


def cube_vs_model(top_groups: DataFrame, stats: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Ranked groups beside their prediction statistics, in rank order."""
    return beside_predictions(top_groups, stats, dims).orderBy("rank")


def cube_change(
    df: DataFrame, dims: Sequence[str], periods: Mapping[str, Column], measure: str = presets.TARGET,
    min_support: int = presets.CUBE_SUPPORT,
) -> DataFrame:
    """Cells of the cube in two periods side by side, kept if either reaches ``min_support``.

    ``periods`` maps each period's name to the condition that its rows meet, earlier first.
    Both are counted in one pass, so a cell without rows in one of them has support 0 there.
    """
    _check(df, dims, measure, min_support)
    y, (before, after) = _label(measure), periods
    counts = {}
    for name, rows in periods.items():
        counts |= {f"_vc_rows_{name}": F.count_if(rows), f"_vc_labelled_{name}": F.count(F.when(rows, y)), f"_vc_sum_{name}": F.sum(F.when(rows, y))}
    base = df.filter(periods[before] | periods[after]).groupBy(*dims).agg(*[v.alias(k) for k, v in counts.items()])
    cells = base.cube(*dims).agg(*[F.grouping(d).alias(f"_vc_g_{i}") for i, d in enumerate(dims)], *[F.sum(k).alias(k) for k in counts])
    rates = {name: F.try_divide(f"_vc_sum_{name}", f"_vc_labelled_{name}") for name in periods}
    return cells.filter(F.greatest(f"_vc_rows_{before}", f"_vc_rows_{after}") >= min_support).select(
        *[F.when(F.col(f"_vc_g_{i}") == 1, F.lit(ALL)).otherwise(F.col(d).cast("string")).alias(d) for i, d in enumerate(dims)],
        *[F.col(f"_vc_rows_{name}").alias(f"support_{name}") for name in periods],
        *[rate.alias(f"rate_{name}") for name, rate in rates.items()],
        (rates[after] - rates[before]).alias("rate_change"),
    )
