"""Exact, linearly interpolated quantiles with bounded memory.

``percentile`` holds every distinct value of a column in one buffer.  That suits survey codes, whose
domain is small.  A column with many distinct values is narrowed down instead: a sketch of fixed size
gives a range that holds the wanted rank, the values below it are counted, and only the range's own
values are looked at, again through a sketch while they are too many.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEW_VALUES = 200_000  # distinct ones that a buffer may hold
ACCURACY = 10_000  # of a sketch: ranks are off by at most one in so many


def number(column: str) -> Column:
    """The column as a double, NaN read as NULL."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], few: int = FEW_VALUES) -> dict[str, list[float] | None]:
    """The quantiles of each column's values; None for a column without any.

    NULL and NaN don't count.  Columns with up to ``few`` distinct values take one pass together.
    """
    columns = list(dict.fromkeys(columns))
    sizes = df.agg(*[F.struct(F.count(number(c)).alias("n"), F.approx_count_distinct(number(c), 0.05).alias("distinct")).alias(c) for c in columns]).first()
    # The estimate is off by a fifth in rare cases only.
    small = [c for c in columns if sizes[c]["distinct"] <= 0.8 * few]
    found: dict[str, list[float] | None] = dict.fromkeys(columns)
    if small:
        found |= df.agg(*[F.percentile(number(c), list(probabilities)).alias(c) for c in small]).first().asDict()
    for c in columns:
        if c not in small:
            found[c] = _interpolated(df.select(number(c).alias("value")).filter("value is not null"), sizes[c]["n"], probabilities, few)
    return found


def _interpolated(values: DataFrame, n: int, probabilities: Sequence[float], few: int) -> list[float]:
    places = [p * (n - 1) for p in probabilities]
    ranks = sorted({int(r) for place in places for r in (math.floor(place), math.ceil(place))})
    at = dict(zip(ranks, select_ranks(values, n, ranks, few), strict=True))
    return [at[math.floor(x)] + (x - math.floor(x)) * (at[math.ceil(x)] - at[math.floor(x)]) for x in places]


def select_ranks(values: DataFrame, n: int, ranks: Sequence[int], few: int = FEW_VALUES) -> list[float]:
    """The values with these 0-based ``ranks`` among the ``n`` of column ``value``, all of them present."""
    if n <= few:
        counts = sorted((r["value"], r["count"]) for r in values.groupBy("value").count().collect())
        found, below, left = {}, 0, list(ranks)
        for value, count in counts:
            while left and left[0] < below + count:
                found[left.pop(0)] = value
            below += count
        return [found[r] for r in ranks]
    # For each rank a sketch's values a little below and above it, which can't miss it.
    edges = [p for r in ranks for p in (max(0.0, r / n - 2 / ACCURACY), min(1.0, (r + 1) / n + 2 / ACCURACY))]
    row = values.agg(F.min("value").alias("low"), F.max("value").alias("high"), F.percentile_approx("value", edges, ACCURACY).alias("edges")).first()
    ranges = [(row.low if edges[2 * i] == 0 else row.edges[2 * i], row.high if edges[2 * i + 1] == 1 else row.edges[2 * i + 1]) for i in range(len(ranks))]
    v = F.col("value")
    counts = values.agg(*[F.struct(F.count_if(v < low).alias("below"), F.count_if((v > low) & (v < high)).alias("inside"),
                                   F.count_if(v == low).alias("on_low")).alias(str(i)) for i, (low, high) in enumerate(ranges)]).first()
    found = []
    for i, (rank, (low, high)) in enumerate(zip(ranks, ranges, strict=True)):
        place = rank - counts[i]["below"]
        if place < counts[i]["on_low"]:
            found.append(low)
        elif place >= counts[i]["on_low"] + counts[i]["inside"]:
            found.append(high)
        else:
            found += select_ranks(values.filter((v > low) & (v < high)), counts[i]["inside"], [place - counts[i]["on_low"]], few)
    return found
