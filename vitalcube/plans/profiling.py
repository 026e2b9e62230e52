"""Exploratory profiles of the survey extract, as small long-format tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.operators import profile
from vitalcube.sources import tables


def _survey(spark: SparkSession, root: str) -> DataFrame:
    return tables.survey_responses(spark, root)


def survey_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, row, non-null and null counts of every stored column."""
    return profile.column_profile(_survey(spark, root))


def survey_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the 22 survey columns."""
    return profile.describe_numeric(_survey(spark, root), presets.SURVEY_COLUMNS)


def survey_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-null values of every stored column."""
    return profile.cardinality(_survey(spark, root))


def survey_approx_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct counts, exact for small domains."""
    return profile.approx_cardinality(_survey(spark, root))


def survey_value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of each value of the 19 code columns."""
    return profile.value_distribution(_survey(spark, root), presets.CODE_COLUMNS)


def survey_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each target label, missing included."""
    return profile.class_balance(_survey(spark, root), presets.TARGET)


def survey_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of all 22 survey columns."""
    return profile.correlation_matrix(_survey(spark, root), presets.SURVEY_COLUMNS)


def survey_target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """The ten columns most positively correlated with the target."""
    return profile.target_correlation(_survey(spark, root), presets.TARGET, presets.FEATURE_COLUMNS, 10)


def survey_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (value, label) for Age, Income and GenHlth."""
    return profile.crosstab_by_target(_survey(spark, root), ("Age", "Income", "GenHlth"), presets.TARGET)


def survey_histogram(spark: SparkSession, root: str) -> DataFrame:
    """30 equal-width bins per measure."""
    return profile.histogram(_survey(spark, root), presets.MEASURES, 30)


def survey_bmi_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of BMI per target class on a 200-point grid."""
    return profile.kernel_density(_survey(spark, root), "BMI", presets.TARGET, 200)


def survey_eda_report(spark: SparkSession, root: str) -> DataFrame:
    """One long table (section, column, item, value) gathering the profiles: column
    counts, numeric summaries, class balance, target correlations, value shares,
    per-class counts, histograms, the correlation matrix and the density of BMI in each class."""
    src = _survey(spark, root)

    def rows(df: DataFrame, section: str, column, item, value) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"), F.col(column).cast("string").alias("column") if isinstance(column, str) else column.alias("column"),
            item.cast("string").alias("item"), value.cast("double").alias("value"),
        )

    prof = profile.column_profile(src)
    parts = [
        rows(prof.select("column", F.explode(F.map_from_arrays(
            F.array(F.lit("rows"), F.lit("non_null"), F.lit("nulls")),
            F.array(F.col("rows").cast("double"), F.col("non_null").cast("double"), F.col("nulls").cast("double")),
        )).alias("k", "v")), "missing", "column", F.col("k"), F.col("v")),
    ]
    desc = profile.describe_numeric(src, presets.SURVEY_COLUMNS)
    stats = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    parts.append(rows(
        desc.select("column", F.explode(F.map_from_arrays(
            F.array(*[F.lit(s) for s in stats]), F.array(*[F.col(s).cast("double") for s in stats])
        )).alias("k", "v")), "summary", "column", F.col("k"), F.col("v"),
    ))
    bal = profile.class_balance(src, presets.TARGET)
    parts.append(rows(bal, "class_balance", F.lit(presets.TARGET), F.coalesce(F.col("label").cast("string"), F.lit("missing")), F.col("ratio")))
    tc = profile.target_correlation(src, presets.TARGET, presets.FEATURE_COLUMNS, 10)
    parts.append(rows(tc, "target_correlation", "column", F.col("rank"), F.col("corr")))
    vd = profile.value_distribution(src, presets.CODE_COLUMNS)
    parts.append(rows(vd, "value_percent", "column", F.col("value"), F.col("percent")))
    ct = profile.crosstab_by_target(src, ("Age", "Income", "GenHlth"), presets.TARGET)
    parts.append(rows(ct, "count_by_target", "column", F.concat_ws("|", F.col("value").cast("string"), F.col("label").cast("string")), F.col("n")))
    hist = profile.histogram(src, presets.MEASURES, 30)
    parts.append(rows(hist, "histogram", "column", F.col("bin"), F.col("n")))
    matrix = profile.correlation_matrix(src, presets.SURVEY_COLUMNS)
    parts.append(rows(matrix, "correlation", "col_a", F.col("col_b"), F.col("corr")))
    density = profile.kernel_density(src, "BMI", presets.TARGET, 200)
    parts.append(rows(density, "density_by_target", F.lit("BMI"), F.concat_ws("|", F.col("label"), F.round("x", 4)), F.col("density")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
