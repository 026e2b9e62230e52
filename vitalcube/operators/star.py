"""Star schema: row ids, dimensions keyed by first appearance, fact lookups,
flattening and integrity checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.operators.ordering import dense_positions
from vitalcube.session import broadcast_if_small


def assign_row_id(df: DataFrame, order_cols: Sequence[str], out_col: str = "row_id") -> DataFrame:
    """Number rows 0..n-1 in source order given by ``order_cols`` (dense, unique).

    Spark has no row order across files, so the source order must be a column order;
    rows that tie on it must be identical copies for the numbering to be unique up to
    swapping equal rows.
    """
    return dense_positions(df, order_cols, out_col)


def build_dimension(
    df: DataFrame, attributes: Sequence[str], key: str, row_id: str = "row_id"
) -> DataFrame:
    """Distinct attribute tuples (NULL equal to NULL), keyed densely from 0 in order of
    first appearance (smallest ``row_id``).

    The tuple set is reduced with a partially aggregated ``groupBy`` before any global
    ordering, so only distinct tuples are ranked.
    """
    firsts = df.groupBy(*attributes).agg(F.min(row_id).alias("_vc_first"))
    keyed = dense_positions(firsts, ["_vc_first"], key)
    return keyed.select(key, *attributes)


def lookup_keys(
    df: DataFrame,
    dimensions: Mapping[str, tuple[DataFrame, str, Sequence[str]]],
) -> DataFrame:
    """Swap each dimension's attribute tuple for its surrogate key (NULL matches NULL).

    ``dimensions`` maps a name to (dimension frame, key column, attribute columns).
    Dimensions are broadcast after a size check; the big side streams through the
    hash joins without a shuffle, so a hot tuple causes no skew.
    """
    out = df
    for _, (dim, key, attrs) in dimensions.items():
        renamed = dim.select(key, *[F.col(a).alias(f"_vc_d_{a}") for a in attrs])
        small = broadcast_if_small(renamed)
        cond = None
        for a in attrs:
            term = out[a].eqNullSafe(small[f"_vc_d_{a}"])
            cond = term if cond is None else cond & term
        out = out.join(small, cond, "left").drop(*[f"_vc_d_{a}" for a in attrs])
    return out


def build_fact(
    df: DataFrame,
    dimensions: Mapping[str, tuple[DataFrame, str, Sequence[str]]],
    id_col: str = presets.FACT_ID,
    measures: Sequence[str] = ("BMI",),
    target: str = presets.TARGET,
) -> DataFrame:
    """Fact rows: id, one surrogate key per dimension, measures and target."""
    keyed = lookup_keys(df, dimensions)
    keys = [key for (_, key, _) in dimensions.values()]
    return keyed.select(id_col, *keys, *measures, target)


def flatten_star(
    fact: DataFrame,
    dimensions: Mapping[str, tuple[DataFrame, str, Sequence[str]]],
    attributes: Sequence[str] | None = None,
    fact_columns: Sequence[str] = (presets.FACT_ID,),
    tail_columns: Sequence[str] = ("BMI", presets.TARGET),
) -> DataFrame:
    """Inner-join the fact to every dimension on its key, as stored.

    A fact row whose key misses a dimension drops out, and a key stored on k dimension
    rows yields k rows.  All dimensions are joined even when none of their attributes
    is wanted, because they change the row multiset.  Each dimension is broadcast after
    a size check.  Output: ``fact_columns``, the attributes (all, in dimension order,
    or ``attributes``), then ``tail_columns``.
    """
    out = fact
    all_attrs = []
    for _, (dim, key, attrs) in dimensions.items():
        all_attrs.extend(attrs)
        wanted = [a for a in attrs if attributes is None or a in attributes]
        out = out.join(broadcast_if_small(dim.select(key, *wanted)), key, "inner")
    chosen = list(attributes) if attributes is not None else all_attrs
    return out.select(*fact_columns, *chosen, *tail_columns)


def star_integrity(
    fact: DataFrame,
    fact_name: str,
    fact_key: str,
    dimensions: Mapping[str, tuple[DataFrame, str, Sequence[str]]],
) -> DataFrame:
    """Duplicate primary keys per table and orphan foreign keys per dimension.

    One row per (table_name, check) with ``bad_keys`` and ``rows_affected``; zero counts
    are included.  Each check is a partially aggregated ``groupBy`` (or a left-anti
    join against the broadcast dimension keys).
    """
    def duplicates(df: DataFrame, name: str, key: str) -> DataFrame:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        return per_key.agg(
            F.count(F.lit(1)).alias("bad_keys"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows_affected")
        ).select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check"), "bad_keys", "rows_affected")

    parts = [duplicates(fact, fact_name, fact_key)]
    for name, (dim, key, _) in dimensions.items():
        parts.append(duplicates(dim, name, key))
    for name, (dim, key, _) in dimensions.items():
        keys = broadcast_if_small(dim.select(key).distinct())
        orphans = fact.select(key).join(keys, key, "left_anti").groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            orphans.agg(
                F.count(F.lit(1)).alias("bad_keys"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows_affected")
            ).select(F.lit(name).alias("table_name"), F.lit("orphan_key").alias("check"), "bad_keys", "rows_affected")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
