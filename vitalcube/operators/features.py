"""Feature preparation fitted on training rows: scaling, median imputation, quantile
clipping and vector assembly.

Each fitted step is a ``pyspark.ml`` Estimator/Model pair whose statistics are
computed with Spark aggregates and stored as params, so one saved ``PipelineModel``
carries a model together with its preprocessing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.functions.clean import clip
from vitalcube.operators.quantiles import exact_quantiles


def _double(c: str):
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def fit_mean_std(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population std of non-null values per column; a std of 0 (or none)
    becomes 1, as the scaler divides by it."""
    row = df.agg(*[x for c in columns for x in (F.avg(_double(c)).alias(f"m_{c}"), F.stddev_pop(_double(c)).alias(f"s_{c}"))]).collect()[0]
    out = {}
    for c in columns:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], s if s not in (None, 0.0) else 1.0)
    return out


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count) of non-null
    values per column, with bounded memory."""
    return {c: found and found[0] for c, found in exact_quantiles(df, columns, [0.5]).items()}


def apply_scaling(df: DataFrame, stats: dict[str, tuple[float | None, float]]) -> DataFrame:
    """(x - mean) / std with fitted statistics; NULL stays NULL."""
    return df.withColumns({
        c: (_double(c) - F.lit(m)) / F.lit(s) if m is not None else _double(c) for c, (m, s) in stats.items()
    })


def apply_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill NULL/NaN with the fitted median; a column without a median is unchanged."""
    return df.withColumns({
        c: F.coalesce(_double(c), F.lit(m).cast("double")) if m is not None else F.col(c) for c, m in medians.items()
    })


class _ColumnStats(Params):
    """Per-column fitted values, stored as params so the model round-trips."""

    values = Param(Params._dummy(), "values", "fitted value per input column", TypeConverters.toListFloat)
    values2 = Param(Params._dummy(), "values2", "second fitted value per input column", TypeConverters.toListFloat)
    present = Param(Params._dummy(), "present", "1 where a column has fitted values", TypeConverters.toListInt)


class StandardScalerModel(Model, HasInputCols, _ColumnStats, DefaultParamsReadable, DefaultParamsWritable):
    """Applies (x - mean) / std in place to each input column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        means, stds, present = self.getOrDefault("values"), self.getOrDefault("values2"), self.getOrDefault("present")
        return apply_scaling(dataset, {c: (means[i] if present[i] else None, stds[i]) for i, c in enumerate(cols)})


class StandardScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the mean and population std (0 read as 1) of each input column."""

    def __init__(self, inputCols: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(inputCols))

    def _fit(self, dataset: DataFrame) -> StandardScalerModel:
        cols = self.getInputCols()
        stats = fit_mean_std(dataset, cols)
        model = StandardScalerModel()
        model._set(
            inputCols=cols,
            values=[stats[c][0] if stats[c][0] is not None else 0.0 for c in cols],
            values2=[stats[c][1] for c in cols],
            present=[int(stats[c][0] is not None) for c in cols],
        )
        return model


class MedianImputerModel(Model, HasInputCols, _ColumnStats, DefaultParamsReadable, DefaultParamsWritable):
    """Fills missing values of each input column with its fitted median."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols, vals, present = self.getInputCols(), self.getOrDefault("values"), self.getOrDefault("present")
        return apply_medians(dataset, {c: (vals[i] if present[i] else None) for i, c in enumerate(cols)})


class MedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits exact medians (interpolated for even counts), unlike MLlib's ``Imputer``,
    whose median is an approximate order statistic."""

    def __init__(self, inputCols: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(inputCols))

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        med = fit_medians(dataset, cols)
        model = MedianImputerModel()
        model._set(
            inputCols=cols,
            values=[med[c] if med[c] is not None else 0.0 for c in cols],
            present=[int(med[c] is not None) for c in cols],
        )
        return model


class QuantileClipperModel(Model, HasInputCols, _ColumnStats, DefaultParamsReadable, DefaultParamsWritable):
    """Clips each input column to its fitted [low, high]; NULL stays NULL."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        lows, highs, present = self.getOrDefault("values"), self.getOrDefault("values2"), self.getOrDefault("present")
        return dataset.withColumns({c: clip(c, lows[i], highs[i]) for i, c in enumerate(cols) if present[i]})


class QuantileClipper(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits exact interpolated ``lower``/``upper`` quantiles per input column."""

    lower = Param(Params._dummy(), "lower", "lower quantile", TypeConverters.toFloat)
    upper = Param(Params._dummy(), "upper", "upper quantile", TypeConverters.toFloat)

    def __init__(self, inputCols: Sequence[str] = (), lower: float = presets.WINSOR_LOW, upper: float = presets.WINSOR_HIGH):
        super().__init__()
        self._set(inputCols=list(inputCols), lower=lower, upper=upper)

    def _fit(self, dataset: DataFrame) -> QuantileClipperModel:
        from vitalcube.operators.clean import collect_bounds, quantile_bounds

        cols = self.getInputCols()
        b = collect_bounds(quantile_bounds(dataset, cols, self.getOrDefault("lower"), self.getOrDefault("upper")))
        model = QuantileClipperModel()
        model._set(
            inputCols=cols,
            values=[b[c][0] if b[c][0] is not None else 0.0 for c in cols],
            values2=[b[c][1] if b[c][1] is not None else 0.0 for c in cols],
            present=[int(b[c][0] is not None) for c in cols],
        )
        return model


def standard_scale(train: DataFrame, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``columns`` of ``df`` with statistics of ``train``."""
    return StandardScaler(columns).fit(train).transform(df)


def median_impute(train: DataFrame, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values of ``columns`` in ``df`` with medians of ``train``."""
    return MedianImputer(columns).fit(train).transform(df)


def impute_and_winsorize(
    train: DataFrame, df: DataFrame, columns: Sequence[str], low_q: float = presets.WINSOR_LOW,
    high_q: float = presets.WINSOR_HIGH,
) -> DataFrame:
    """Impute with train medians, fit clip bounds on the imputed train rows, clip all."""
    imputer = MedianImputer(columns).fit(train)
    clipper = QuantileClipper(columns, low_q, high_q).fit(imputer.transform(train))
    return clipper.transform(imputer.transform(df))


def feature_array(df: DataFrame, columns: Sequence[str], out_col: str = "features") -> DataFrame:
    """The columns as one ``array<double>`` per row, NULLs kept in their slots."""
    return df.withColumn(out_col, F.array(*[F.col(c).cast("double") for c in columns]))


class ConstantFiller(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULL (and NaN) in each input column by a constant, so a code the form
    left blank reaches a tree model as a value of its own instead of an error."""

    value = Param(Params._dummy(), "value", "fill value", TypeConverters.toFloat)

    def __init__(self, inputCols: Sequence[str] = (), value: float = -1.0):
        super().__init__()
        self._set(inputCols=list(inputCols), value=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        v = self.getOrDefault("value")
        return dataset.withColumns({c: F.coalesce(_double(c), F.lit(v)) for c in self.getInputCols()})
