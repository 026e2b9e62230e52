"""Projection, typing, quantile bounds, clipping and the warehouse cleaning step."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.functions.clean import clip, to_code, to_measure
from vitalcube.operators.quantiles import exact_quantiles

log = logging.getLogger(__name__)

Bounds = Mapping[str, tuple[float | None, float | None]]


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise naming every column of ``columns`` that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def select_features(df: DataFrame, features: Sequence[str], target: str | None = presets.TARGET) -> DataFrame:
    """Project ``features`` plus ``target``, failing with all missing names at once."""
    wanted = list(features) + ([target] if target else [])
    require_columns(df, wanted)
    return df.select(*wanted)


def coerce_types(
    df: DataFrame,
    codes: Sequence[str] = presets.CODE_COLUMNS,
    measures: Sequence[str] = presets.MEASURES,
    keep: Sequence[str] = (),
    on_fraction: str = "error",
) -> DataFrame:
    """Codes (and the target) to bigint, measures to double; NaN and unparsable values
    to NULL.  Requested columns absent from ``df`` are skipped.

    Output columns: ``keep`` then the typed columns in the input's column order.
    A fractional code raises unless ``on_fraction="null"``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    code_set, measure_set = set(codes), set(measures)
    out = [F.col(c) for c in keep]
    for name in df.columns:
        if name in code_set:
            out.append(to_code(name, types[name], on_fraction).alias(name))
        elif name in measure_set:
            out.append(to_measure(name, types[name]).alias(name))
    return df.select(*out)


def typed_survey(df: DataFrame, keep: Sequence[str] = ("response_id",)) -> DataFrame:
    """The survey extract typed as :func:`coerce_types` does, with ``keep`` in front."""
    return coerce_types(df, keep=[c for c in keep if c in df.columns])


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, Observation]:
    """Drop rows with a NULL (or NaN) in any ``required`` column.

    Returns the kept rows and an :class:`Observation` that, once an action has run on
    the result, holds ``rows`` (input rows) and ``dropped``.
    """
    require_columns(df, required)
    incomplete = F.lit(False)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for c in required:
        bad = F.col(c).isNull()
        if types[c] in ("double", "float"):
            bad = bad | F.isnan(c)
        incomplete = incomplete | bad
    report = Observation("drop_incomplete")
    observed = df.observe(report, F.count(F.lit(1)).alias("rows"), F.count_if(incomplete).alias("dropped"))
    return observed.filter(~incomplete), report


def quantile_bounds(
    df: DataFrame, columns: Sequence[str], low_q: float = presets.WINSOR_LOW, high_q: float = presets.WINSOR_HIGH
) -> DataFrame:
    """Exact, linearly interpolated ``low_q`` and ``high_q`` quantiles of each column.

    NULL and NaN are ignored; a column with no values gets NULL bounds.  Memory is bounded
    however many distinct values a column has (see :mod:`vitalcube.operators.quantiles`).
    Returns one row per column: ``column``, ``low``, ``high``.
    """
    found = exact_quantiles(df, columns, [low_q, high_q])
    return df.sparkSession.createDataFrame([(c, *(found[c] or (None, None))) for c in columns], "column string, low double, high double")


def approx_quantile_bounds(
    df: DataFrame,
    columns: Sequence[str],
    low_q: float = presets.WINSOR_LOW,
    high_q: float = presets.WINSOR_HIGH,
    accuracy: int = 100_000,
) -> DataFrame:
    """Approximate quantile bounds with a fixed-size sketch per column.

    ``percentile_approx`` keeps a Greenwald-Khanna summary, so memory does not grow
    with the data; each bound is a value taken by the column whose rank error is at
    most ``1 / accuracy`` of the non-null count.
    """
    aggs = [
        F.percentile_approx(F.when(~F.isnan(c), F.col(c).cast("double")), [low_q, high_q], accuracy).alias(c)
        for c in columns
    ]
    wide = df.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c)[0].alias("low"), F.col(c)[1].alias("high"))
                for c in columns
            ])
        ).alias("b")
    ).select("b.column", "b.low", "b.high")


def collect_bounds(bounds: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Fitted bounds (one row per column) as a dict, to apply as literals."""
    return {r["column"]: (r["low"], r["high"]) for r in bounds.collect()}


def winsorize(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Clip each bounded column to its (low, high); NULL/NaN become NULL, a NULL bound
    leaves that side open, and columns without bounds (or absent) are unchanged."""
    replacements = {
        c: clip(c, lo, hi) for c, (lo, hi) in bounds.items() if c in df.columns
    }
    return df.withColumns(replacements) if replacements else df


def clean_for_warehouse(
    df: DataFrame,
    columns: Sequence[str] = presets.SURVEY_COLUMNS,
    measures: Sequence[str] = presets.MEASURES,
    keep: Sequence[str] = ("response_id",),
    apply_winsorize: bool = True,
    low_q: float = presets.WINSOR_LOW,
    high_q: float = presets.WINSOR_HIGH,
    drop_missing: bool = True,
) -> tuple[DataFrame, Observation | None, dict]:
    """Require columns, coerce, clip measures with bounds fitted on all rows (before
    any drop), then drop incomplete rows.

    Returns the cleaned frame, the drop report (``None`` when dropping is off) and the
    fitted bounds.  The bounds are computed here (one aggregation job) because they are
    applied as literals.
    """
    require_columns(df, columns)
    typed = coerce_types(
        df.select(*[c for c in keep if c in df.columns], *columns),
        codes=[c for c in columns if c not in measures],
        measures=measures,
        keep=[c for c in keep if c in df.columns],
    )
    bounds: dict = {}
    if apply_winsorize:
        bounds = collect_bounds(quantile_bounds(typed, list(measures), low_q, high_q))
        typed = winsorize(typed, bounds)
    report = None
    if drop_missing:
        typed, report = drop_incomplete(typed, list(columns))
    return typed, report, bounds


def log_drop_report(report: Observation | None, what: str) -> dict:
    """Log and return the counts of a finished drop step."""
    if report is None:
        return {}
    counts = report.get
    log.warning("%s: dropped %s of %s rows with missing required values", what, counts.get("dropped"), counts.get("rows"))
    return counts
