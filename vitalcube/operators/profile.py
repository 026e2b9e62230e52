"""Column profiles: counts, summaries, distributions, correlations and densities.

Each profile is one (or two) aggregation passes that return a small long-format
table; nothing is collected row by row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalcube import presets
from vitalcube.operators.quantiles import exact_quantiles
from vitalcube.session import side_by_side

FEW_VALUES = 10_000  # distinct ones of a column that a task may hold
KERNEL_REACH = 39  # bandwidths beyond which a Gaussian is 0 as a double


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _value(df: DataFrame, c: str) -> Column:
    """The column with NaN read as NULL (NaN counts as missing)."""
    return F.when(~F.isnan(c), F.col(c)) if _is_float(df, c) else F.col(c)


def _double(df: DataFrame, c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def _long_format(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: stored type, row count, non-null and null counts (NaN counts as
    null), and the total of nulls over all columns on every row.  One pass."""
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(_value(df, c)).alias(f"_nn_{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = _long_format(wide, [
        F.struct(
            F.lit(c).alias("column"), F.lit(types[c]).alias("data_type"), F.col("_rows").alias("rows"),
            F.col(f"_nn_{i}").alias("non_null"), (F.col("_rows") - F.col(f"_nn_{i}")).alias("nulls"),
        )
        for i, c in enumerate(cols)
    ])
    return rows.withColumn("total_nulls", F.sum("nulls").over(Window.partitionBy()))


def describe_numeric(df: DataFrame, columns: Sequence[str] = presets.SURVEY_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column, over
    non-null values."""
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(columns):
        v = _double(df, c)
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    return _long_format(wide, [
        F.struct(
            F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"),
            *[F.lit(q).cast("double").alias(name) for name, q in zip(("p25", "p50", "p75"), quartiles[c] or [None] * 3, strict=True)],
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ])


def cardinality(df: DataFrame, columns: Sequence[str] | None = None, few: int = FEW_VALUES) -> DataFrame:
    """Exact distinct non-null values per column (NaN excluded).

    Columns that a coarse sketch puts below ``few`` values gather them in sets, all in one
    pass over the rows.  Each of the others is counted on its own, reading only that column.
    """
    cols = list(columns or df.columns)
    sketch = df.agg(*[F.approx_count_distinct(_value(df, c), 0.05).alias(f"d{i}") for i, c in enumerate(cols)]).first()
    small = [i for i in range(len(cols)) if sketch[i] < few]
    found = {}
    if small:
        # Adding zero makes one value of 0.0 and -0.0.
        values = {i: _value(df, cols[i]) + F.lit(0.0) if _is_float(df, cols[i]) else _value(df, cols[i]) for i in small}
        found = dict(zip(small, df.agg(*[F.size(F.collect_set(v)).alias(f"d{i}") for i, v in values.items()]).first(), strict=True))
    large = [i for i in range(len(cols)) if i not in found]
    found |= zip(large, side_by_side(lambda i: df.select(_value(df, cols[i]).alias("v")).filter("v is not null").distinct().count(), large), strict=True)
    return df.sparkSession.createDataFrame([(c, found[i]) for i, c in enumerate(cols)], "column string, n_distinct bigint")


def approx_cardinality(
    df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01, exact_below: int = 10_000,
    scout_rsd: float = 0.05,
) -> DataFrame:
    """Distinct counts with HyperLogLog++ sketches (fixed memory per column, relative
    standard error ``rsd``), exact for small domains.

    A cheap scouting pass with coarse sketches (``scout_rsd``) sorts the columns; one
    more pass then counts the columns estimated below ``exact_below`` exactly (cheap
    for them) and sketches only the large ones at ``rsd``, so fine sketches are built
    just where they are needed."""
    cols = list(columns or df.columns)
    scout = df.agg(*[F.approx_count_distinct(_value(df, c), scout_rsd).alias(f"d{i}") for i, c in enumerate(cols)])
    estimates = scout.collect()[0]
    large = {c for i, c in enumerate(cols) if estimates[f"d{i}"] >= exact_below}
    row = df.agg(*[
        (F.approx_count_distinct(_value(df, c), rsd) if c in large else F.count_distinct(_value(df, c))).alias(f"e{i}")
        for i, c in enumerate(cols)
    ]).collect()[0]
    rows = [(c, int(row[f"e{i}"])) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "column string, n_distinct bigint")


def _stack(df: DataFrame, columns: Sequence[str], value_name: str = "value") -> DataFrame:
    """(column, value) pairs of ``columns`` as doubles, NaN read as NULL."""
    return df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), _double(df, c).alias(value_name)) for c in columns
        ])).alias("s")
    ).select("s.*")


def value_distribution(df: DataFrame, columns: Sequence[str] = presets.CODE_COLUMNS) -> DataFrame:
    """Count and percent (half-even, 2 decimals) of each non-null value per column."""
    counts = _stack(df, columns).filter(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    share = F.bround(F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy("column")), 2)
    return counts.select("column", "value", "n", share.alias("percent"))


def class_balance(df: DataFrame, target: str = presets.TARGET) -> DataFrame:
    """Count and share of each label, the missing label (NULL or NaN) included."""
    counts = df.groupBy(_double(df, target).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("label", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("ratio"))


MOMENTS_SCHEMA = "a long, b long, n double, sx double, sy double, sxx double, syy double, sxy double"


def _moment_blocks(names: list[str]):
    """Per Arrow batch, the pairwise-complete moment sums of every ordered column pair
    as one small block of rows (columns x columns), computed with numpy."""

    def run(batches):
        k = len(names)
        acc = None
        for pdf in batches:
            x = pdf[names].to_numpy(dtype="float64", na_value=np.nan)
            present = ~np.isnan(x)
            m = present.astype("float64")
            x0 = np.where(present, x, 0.0)
            parts = (m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0)
            acc = parts if acc is None else tuple(p + q for p, q in zip(acc, parts))
        if acc is None:
            return
        n, s, q, p = acc
        a_idx, b_idx = np.divmod(np.arange(k * k), k)
        yield pd.DataFrame({
            "a": a_idx, "b": b_idx, "n": n.ravel(), "sx": s.ravel(), "sy": s.T.ravel(),
            "sxx": q.ravel(), "syy": q.T.ravel(), "sxy": p.ravel(),
        })

    return run


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(col_a, col_b, corr) for every ordered pair of ``columns``: Pearson correlation
    over rows where both are present (NaN read as NULL); NULL with fewer than two such
    rows or when either side is constant over them.

    One scan: each task folds its rows into pairwise moment sums with vectorised
    numpy (a fixed columns x columns block per task, whatever the row count), and a
    small aggregation adds the blocks.  Only the listed columns are read.
    """
    cols = list(columns)
    names = [f"v{i}" for i in range(len(cols))]
    values = df.select(*[_double(df, c).alias(n) for c, n in zip(cols, names)])
    sums = values.mapInPandas(_moment_blocks(names), MOMENTS_SCHEMA).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]
    )
    vx = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")
    cov = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    # A constant side has zero spread up to rounding of the sums.
    flat_x = vx <= F.lit(1e-12) * F.col("n") * F.col("sxx")
    flat_y = vy <= F.lit(1e-12) * F.col("n") * F.col("syy")
    r = F.when((F.col("n") >= 2) & ~flat_x & ~flat_y, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(vx * vy))))
    r = F.when(F.col("a") == F.col("b"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    lookup = df.sparkSession.createDataFrame(list(enumerate(cols)), "i long, name string")
    return sums.join(F.broadcast(lookup.select(F.col("i").alias("a"), F.col("name").alias("col_a"))), "a").join(
        F.broadcast(lookup.select(F.col("i").alias("b"), F.col("name").alias("col_b"))), "b"
    ).select("col_a", "col_b", r.alias("corr"))


def correlation_matrix(df: DataFrame, columns: Sequence[str] = presets.SURVEY_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair (diagonal included) over
    pairwise-complete rows; see :func:`pairwise_correlations`."""
    return pairwise_correlations(df, columns)


def target_correlation(
    df: DataFrame, target: str = presets.TARGET, columns: Sequence[str] = presets.FEATURE_COLUMNS, top: int = 10
) -> DataFrame:
    """The ``top`` columns by signed correlation with ``target`` (NULLs dropped)."""
    pairs = pairwise_correlations(df, [target, *[c for c in columns if c != target]])
    ranked = pairs.filter((F.col("col_a") == target) & (F.col("col_b") != target) & F.col("corr").isNotNull())
    order = [F.col("corr").desc(), F.col("column").asc()]
    return ranked.select(F.col("col_b").alias("column"), "corr").orderBy(*order).limit(top).select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "column", "corr"
    )


def crosstab_by_target(
    df: DataFrame, columns: Sequence[str] = ("Age", "Income", "GenHlth"), target: str = presets.TARGET
) -> DataFrame:
    """Rows per (column, value, label) where both are present."""
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), _double(df, c).alias("value"), _double(df, target).alias("label"))
            for c in columns
        ])).alias("s")
    ).select("s.*")
    return stacked.filter(F.col("value").isNotNull() & F.col("label").isNotNull()).groupBy(
        "column", "value", "label"
    ).agg(F.count(F.lit(1)).alias("n"))


def histogram(df: DataFrame, columns: Sequence[str] = presets.MEASURES, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column; the last bin includes the maximum,
    empty bins are listed, and a constant column is one bin.

    A first pass finds each column's range; the second assigns bins exactly against
    the bin edges ``min + k * width`` and counts, joined to the broadcast range table.
    """
    stacked = _stack(df, columns, "v").filter(F.col("v").isNotNull())
    ranges = stacked.groupBy("column").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins

    def edge(k):
        return F.col("lo") + k * w

    k0 = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / w).cast("long") + 1, F.lit(1)), F.lit(bins))
    k1 = F.when((k0 > 1) & (F.col("v") < edge(k0 - 1)), k0 - 1).when(
        (k0 < bins) & (F.col("v") >= edge(k0)), k0 + 1
    ).otherwise(k0)
    binned = stacked.join(F.broadcast(ranges), "column").select(
        "column", F.when(F.col("hi") == F.col("lo"), F.lit(1).cast("long")).otherwise(k1).alias("bin")
    )
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(
        "column", "lo", "hi",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    ).withColumn("bin", F.col("bin").cast("long"))
    out = grid.join(counts, ["column", "bin"], "left")
    return out.select(
        "column", "bin",
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(edge(F.col("bin") - 1)).alias("bin_low"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(edge(F.col("bin"))).alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
    )


def kernel_density(
    df: DataFrame, column: str = "BMI", target: str = presets.TARGET, points: int = 200, labels: Sequence[int] = (0, 1)
) -> DataFrame:
    """Gaussian kernel density of ``column`` for each label on a ``points`` grid from
    min - 3h to max + 3h, bandwidth h = s * m^(-1/5) (Scott's rule).

    Values are first reduced to (label, value, count).  The points are evenly spaced, so each
    distinct value finds by division those that it can add to, and meets no others.
    """
    x, y = _double(df, column), _double(df, target)
    rows = df.select(y.alias("label"), x.alias("x")).filter(
        F.col("label").isNotNull() & F.col("x").isNotNull() & F.col("label").isin([float(v) for v in labels])
    ).withColumn("label", F.col("label").cast("long"))
    values = rows.groupBy("label", "x").agg(F.count(F.lit(1)).alias("c"))
    stats = rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("m"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).filter((F.col("m") >= 2) & (F.col("s") > 0)).withColumn("h", F.col("s") * F.pow(F.col("m").cast("double"), F.lit(-0.2)))
    grid = stats.select("label", "m", "h", (F.col("lo") - 3 * F.col("h")).alias("a"), (F.col("hi") + 3 * F.col("h")).alias("b"))
    step = (F.col("b") - F.col("a")) / (points - 1)
    gx = F.col("a") + F.col("point") * (F.col("b") - F.col("a")) / (points - 1)
    first = F.greatest(F.floor((F.col("x") - KERNEL_REACH * F.col("h") - F.col("a")) / step), F.lit(0))
    last = F.least(F.ceil((F.col("x") + KERNEL_REACH * F.col("h") - F.col("a")) / step), F.lit(points - 1))
    z = (gx - F.col("x")) / F.col("h")
    # One row for each label, of which there are as many as ``labels``.
    near = values.join(F.broadcast(grid), "label").withColumn("point", F.explode(F.sequence(first, last)))
    sums = near.groupBy("label", "point").agg(F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("k"))
    every = grid.withColumn("point", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(points - 1).cast("long"))))
    density = F.coalesce("k", F.lit(0.0)) / (F.col("m") * F.col("h") * math.sqrt(2 * math.pi))
    return every.join(sums, ["label", "point"], "left").select("label", "point", gx.alias("x"), density.alias("density"))
