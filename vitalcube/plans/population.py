"""Clinic patients beside the warehouse population."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.operators import cube, rules
from vitalcube.plans.warehouse import flatten_stored_star, warehouse_cube
from vitalcube.sources import tables


def closest_cells(profiles: DataFrame, cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Beside each distinct row of ``profiles`` (``dimensions`` as text) the cube cell that fits it most closely.

    A cell fits if each of its dimensions is rolled up or equals the profile's, which a null never does.  The
    cell with the fewest rolled-up dimensions counts, then the largest, then the one that keeps an earlier
    dimension.  Each profile meets only its own 2^d possible cells, by an equi-join.
    """
    named = profiles.select(*[F.col(d).alias(f"_of_{d}") for d in dimensions]).distinct()
    for d in dimensions:
        own = F.struct(F.col(f"_of_{d}").alias("value"), F.lit(1).alias("kept"))
        named = named.withColumn(f"_as_{d}", F.explode(F.array(own, F.struct(F.lit(cube.ALL).alias("value"), F.lit(0).alias("kept")))))
    kept = F.array(*[F.col(f"_as_{d}.kept") for d in dimensions])
    options = named.select(*[f"_of_{d}" for d in dimensions], *[F.col(f"_as_{d}.value").alias(d) for d in dimensions], kept.alias("_kept"))
    rank = F.struct(reduce(lambda a, b: a + b, [F.col("_kept")[i] for i in range(len(dimensions))]), "support", "_kept")
    found = options.join(cells, list(dimensions)).groupBy(*[f"_of_{d}" for d in dimensions]).agg(
        F.max_by(F.struct(*dimensions, "support", "diabetes_rate"), rank).alias("cell"))
    return found


def intake_population_rates(
    spark: SparkSession, root: str, dimensions: Sequence[str] = presets.CUBE_DIMENSIONS, min_support: int = presets.CUBE_SUPPORT,
) -> DataFrame:
    """Each intake submission with the diabetes rate of the closest population group that is large enough."""
    forms = rules.with_derived(rules.distinct_submissions(tables.intake_submissions(spark, root)))
    forms = forms.withColumn("Age", F.when(F.col("raw_age").between(18, 120), F.col("age_band")))
    forms = forms.select("submission_id", *[F.col(d).cast("string").alias(d) for d in dimensions])
    found = closest_cells(forms, warehouse_cube(spark, root, dimensions, min_support), dimensions)
    same = reduce(lambda a, b: a & b, [F.col(d).eqNullSafe(F.col(f"_of_{d}")) for d in dimensions])
    return forms.join(found, same, "left").select("submission_id", "cell.*")


def _values(df: DataFrame, features: Sequence[str], *keep: str) -> DataFrame:
    """Count of each non-null value by feature."""
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    rows = df.select(*keep, each.alias("_v")).select(*keep, "_v.*")
    return rows.filter("value is not null and not isnan(value)").groupBy(*keep, "feature", "value").agg(F.count("*").alias("n"))


def intake_drift(spark: SparkSession, root: str, features: Sequence[str] = presets.FEATURE_COLUMNS) -> DataFrame:
    """How far each month's valid submissions differ from the warehouse population, feature by feature.

    ``distance`` is the largest difference between the two shares of values at or below any value (the
    Kolmogorov-Smirnov statistic).  Both sides are reduced to value counts before they meet.
    """
    forms = rules.with_derived(rules.distinct_submissions(tables.intake_submissions(spark, root))).filter("is_valid")
    month = F.date_trunc("month", F.to_utc_timestamp("submitted_at", F.current_timezone())).cast("date")
    forms = forms.withColumns({"month": month, "_bmi": F.floor(F.col("bmi") + 0.5)}).drop("bmi").withColumns({"BMI": F.col("_bmi"), "Age": F.col("age_band")})
    months = forms.groupBy("month").agg(F.count("*").alias("submissions"))
    asked = months.withColumn("feature", F.explode(F.array(*map(F.lit, features))))
    here, there = _values(forms, features, "month"), _values(flatten_stored_star(spark, root), features)
    both = here.select("month", "feature", "value", "n", F.lit(0).cast("long").alias("m")).unionByName(
        asked.join(there, "feature").select("month", "feature", "value", F.lit(0).cast("long").alias("n"), F.col("n").alias("m")))
    merged = both.groupBy("month", "feature", "value").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    group = Window.partitionBy("month", "feature")
    upto = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda c: F.try_divide(F.sum(c).over(upto), F.sum(c).over(group))
    apart = merged.withColumn("apart", F.abs(share("n") - share("m"))).groupBy("month", "feature").agg(
        *[F.try_divide(F.sum(F.col("value") * F.col(c)), F.sum(c)).alias(out) for c, out in (("n", "intake_mean"), ("m", "warehouse_mean"))],
        F.max("apart").alias("distance"))
    return asked.join(apart, ["month", "feature"], "left").select("month", "feature", "submissions", "intake_mean", "warehouse_mean", "distance")
