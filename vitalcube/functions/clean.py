"""Column expressions for typing and clipping survey values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing_as_null(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """A numeric value with NaN turned into NULL (NaN counts as missing)."""
    c = F.col(col) if isinstance(col, str) else col
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def to_code(name: str, dtype: T.DataType, on_fraction: str = "error") -> Column:
    """An integer code column as bigint.

    NaN and NULL give NULL, an integral value keeps its value, and a fractional value
    raises (``on_fraction="error"``) or becomes NULL (``on_fraction="null"``).  Text is
    accepted when it is a plain decimal number; anything else becomes NULL.
    """
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        s = F.trim(c)
        c = F.when(s.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), s.cast("double"))
        dtype = T.DoubleType()
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    if not isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = c.cast("double")
    # The raw column is referenced directly (never through a nested expression) so the
    # expression stays small when the optimizer inlines it into later steps.
    fraction = (
        F.raise_error(F.concat(F.lit(f"non-integral value in code column {name}: "), c.cast("string")))
        if on_fraction == "error"
        else F.lit(None)
    )
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("long")).when(c != F.floor(c), fraction.cast("long")).otherwise(c.cast("long"))


def to_measure(name: str, dtype: T.DataType) -> Column:
    """A measure column as double with NaN and unparsable text turned into NULL."""
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        s = F.trim(c)
        return F.when(s.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), s.cast("double"))
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def clip(col: Column | str, low, high) -> Column:
    """Clip to [low, high]; NULL (and NaN) stays NULL and a NULL bound leaves that side open.

    ``least``/``greatest`` are avoided on purpose: they would turn NULL into a bound.
    """
    c = F.col(col) if isinstance(col, str) else col
    lo = low if isinstance(low, Column) else F.lit(low).cast("double")
    hi = high if isinstance(high, Column) else F.lit(high).cast("double")
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double"))
        .when(lo.isNotNull() & (c < lo), lo)
        .when(hi.isNotNull() & (c > hi), hi)
        .otherwise(c)
    )


def in_year(col: Column | str, year: int) -> Column:
    """``col`` falls in calendar ``year``, as a date range so Parquet scans can push it
    down and skip row groups (``year(col) = y`` cannot be pushed)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(f"{year}-01-01").cast("date")) & (c < F.lit(f"{year + 1}-01-01").cast("date"))
