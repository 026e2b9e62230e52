"""Global order without a single task.

``Window.orderBy`` with no partition moves every row to one task.  These helpers deal the
rows by ranges of the order columns instead, stage them, number or total them inside their
range, and add the totals of earlier ranges, a table with about one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalcube.session import broadcast_if_small, checkpointed, shuffle_partitions

_RANGE = "_vc_range"


def _order_exprs(order_cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in order_cols]


def dense_positions(
    df: DataFrame,
    order_cols: Sequence[str],
    out_col: str = "row_id",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out_col``: each row's 0-based position in the order of ``order_cols``.

    Positions are dense and unique.  Rows equal in every order column take consecutive
    positions in an unspecified order, so callers give a total order wherever rows that
    tie on the key may differ elsewhere.

    One shuffle sorts the rows by ranges; numbered inside their partition they are staged in
    the shared folder, so that later reads agree, and the sizes of earlier partitions are added.
    """
    order = _order_exprs(order_cols, False)
    ordered = df.repartitionByRange(ranges or shuffle_partitions(df.sparkSession), *order).sortWithinPartitions(*order)
    # The upper bits of the id are the partition, the lower 33 the place in it.
    staged = checkpointed(ordered.withColumn("_vc_id", F.monotonically_increasing_id()))
    located = staged.withColumns({_RANGE: F.shiftright("_vc_id", 33), "_vc_local": F.col("_vc_id").bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = located.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("_vc_n"))
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_RANGE, F.coalesce(F.sum("_vc_n").over(before), F.lit(0)).alias("_vc_offset"))
    return (
        located.join(F.broadcast(offsets), _RANGE)
        .withColumn(out_col, (F.col("_vc_offset") + F.col("_vc_local")).cast("long"))
        .drop(_RANGE, "_vc_id", "_vc_local", "_vc_offset")
    )


def join_values(df: DataFrame, lookup: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Inner join on equal ``columns``, NULL equal to NULL; ``lookup`` is broadcast after a size check."""
    right = broadcast_if_small(lookup.withColumnsRenamed({c: f"_vc_on_{c}" for c in columns}))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_vc_on_{c}")) for c in columns])
    return df.join(right, same).drop(*[f"_vc_on_{c}" for c in columns])


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    descending: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` for each of ``sum_cols``: the total of ``c`` over all rows of the
    same ``partition_cols`` that come at or before this row in ``order_col`` order.

    ``df`` must hold one row per (``partition_cols``, ``order_col``); aggregate first.
    Rows are dealt by ranges of both, staged in the shared folder so that later reads agree,
    and summed within their range; then come the totals of the group's earlier ranges.
    """
    order = _order_exprs([order_col], descending)
    dealt = df.repartitionByRange(ranges or shuffle_partitions(df.sparkSession), *_order_exprs(partition_cols, False), *order)
    ranged = checkpointed(dealt.withColumn(_RANGE, F.spark_partition_id()))
    within = Window.partitionBy(_RANGE, *partition_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(c).over(within).alias(f"_vc_local_{c}") for c in sum_cols])
    totals = ranged.groupBy(_RANGE, *partition_cols).agg(*[F.sum(c).alias(f"_vc_tot_{c}") for c in sum_cols])
    earlier = Window.partitionBy(*partition_cols).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _RANGE, *partition_cols,
        *[F.coalesce(F.sum(f"_vc_tot_{c}").over(earlier), F.lit(0)).alias(f"_vc_off_{c}") for c in sum_cols],
    )
    return join_values(local, offsets, [_RANGE, *partition_cols]).select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_vc_local_{c}") + F.col(f"_vc_off_{c}")).alias(f"cum_{c}") for c in sum_cols],
    )
