"""Keeping a growing star in shape: merging its loads, asking it SQL, and cubes that follow it."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.operators import cube, star
from vitalcube.session import side_by_side
from vitalcube.sources import warehouse

FILE_BYTES = 256 << 20  # aimed at when loads are merged
COUNTED = "_COUNTED"  # names of the loads in a saved cube's counts


def fingerprint(df: DataFrame) -> tuple:
    """Row count and two combined hashes: equal for equal rows in any order."""
    row = F.struct(*[F.col(c) for c in df.columns])
    sums = [F.sum(F.xxhash64(row, F.lit(salt)).cast("decimal(38,0)")) for salt in (1, 2)]
    return tuple(df.agg(F.count("*"), *sums).first())


def compact_star(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the loads of the star under ``root`` into one, and tell what that changed.

    The number of files that a reader opens then follows from the amount of data.  Rows and keys
    stay as they are, which is checked before readers are sent to the merged load; until then, and
    if the merge dies, they read the earlier loads.  Loads that arrive meanwhile are kept beside it.

    One row per table: ``rows``, whether they are the ``same_rows``, and ``files_before`` and ``files_after``.
    """
    loads = warehouse.live_loads(spark, root)
    if not loads:
        raise FileNotFoundError(f"no load is stored under {root}")
    out = warehouse.new_load_dir(root)

    def merge(name: str) -> tuple[int, tuple]:
        stored = warehouse.read_star_table(spark, root, name, require_rows=False, loads=loads)
        files, rows = stored.inputFiles(), fingerprint(stored)
        warehouse.write_table(stored.coalesce(max(1, math.ceil(warehouse.stored_bytes(spark, files) / file_bytes))), out, name)
        if fingerprint(spark.read.parquet(warehouse.star_path(out, name))) != rows:
            raise RuntimeError(f"the merged copy of {name} differs from the stored rows")
        return len(files), rows

    before = dict(zip(warehouse.STAR_TABLES, side_by_side(merge, warehouse.STAR_TABLES), strict=True))
    if not set(loads) <= set(warehouse.live_loads(spark, root)):
        raise RuntimeError(f"another job replaced loads under {root} during the merge")
    warehouse.commit_load(spark, out, replaces=loads, merged=True)

    def found(name: str) -> tuple:
        after, (files, rows) = spark.read.parquet(warehouse.star_path(out, name)), before[name]
        return name, rows[0], fingerprint(after) == rows, files, len(after.inputFiles())

    report = side_by_side(found, warehouse.STAR_TABLES)
    return spark.createDataFrame(report, "table_name string, rows bigint, same_rows boolean, files_before bigint, files_after bigint")


def query_star(spark: SparkSession, root: str, text: str) -> DataFrame:
    """The rows that the SQL ``text`` selects from the star under ``root``, whose tables go by their stored names.

    Fails if a table is missing or empty.  Each call sees the loads committed until then.  Temporary
    views of the session under the same names are back in place afterwards.
    """
    fact, dims = warehouse.read_star(spark, root)
    tables = {presets.FACT_TABLE: fact, **{name: dim for name, (dim, _, _) in dims.items()}}
    hidden = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in tables}
    try:
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return spark.sql(text)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, view in hidden.items():
            view.createOrReplaceTempView(name)


# Diabetes and BMI by income and by doctor visits missed for cost.
COST_BARRIER_SQL = """
SELECT d.Income, a.NoDocbcCost, count(*) AS patients, sum(f.Diabetes_binary) AS positives,
       avg(f.Diabetes_binary) AS rate, avg(f.BMI) AS mean_bmi
FROM fact_patient_health f
JOIN dim_demographic d ON f.DemographicKey = d.DemographicKey
JOIN dim_healthcare_access a ON f.HealthcareAccessKey = a.HealthcareAccessKey
GROUP BY d.Income, a.NoDocbcCost
"""


def _counted(spark: SparkSession, root: str, version: str, live: Sequence[str]) -> set[str] | None:
    """Those of the ``live`` loads that the counts of a saved cube hold, or None if they hold others too."""
    counted = set(warehouse.read_lines(spark, f"{version}/{COUNTED}"))
    held, stands_for = set(), set()
    for load in live:
        merged = warehouse.merged_from(spark, root, load)
        if load in counted or (merged and merged <= counted):
            held.add(load)
            stands_for |= {load} | merged
    return held if counted <= stands_for else None


def update_cube(
    spark: SparkSession, root: str, table: str, dimensions: Sequence[str] = presets.CUBE_DIMENSIONS, min_support: int = presets.CUBE_SUPPORT,
) -> DataFrame:
    """Bring the cube saved under the path ``table`` up to date with the star under ``root``; return its cells.

    Beside the cells, a cube keeps the counts of all its finest groups and the names of the loads in
    them.  Only loads that are not among them are read, so a repeated or interrupted update neither
    loses nor repeats rows.  If stored loads were replaced by other rows, or the dimensions differ, the
    star is counted afresh.  Each update is a new version, which readers find once it is whole.
    """
    live, version = warehouse.live_loads(spark, root), warehouse.current_root(spark, table)
    fact, dims = warehouse.read_star(spark, root)
    known = spark.read.parquet(warehouse.star_path(version, "counts")) if version != table else None
    held = _counted(spark, root, version, live) if known is not None and set(dimensions) <= set(known.columns) else None
    new = [load for load in live if load not in (held or ())]
    if held and new:
        fact = warehouse.read_star_table(spark, root, presets.FACT_TABLE, require_rows=False, loads=new)
    counts = cube.finest_counts(star.flatten_star(fact, dims, attributes=dimensions), dimensions, presets.TARGET)
    if held:
        sums = [F.sum(c).alias(c) for c in counts.columns if c not in dimensions]
        counts = (known.unionByName(counts) if new else known).groupBy(*dimensions).agg(*sums)
    out = warehouse.new_load_dir(table)
    warehouse.write_table(counts, out, "counts")
    warehouse.write_table(cube.cells_of_counts(spark.read.parquet(warehouse.star_path(out, "counts")), dimensions, min_support), out, "cube")
    warehouse.write_lines(spark, f"{out}/{COUNTED}", live)
    warehouse.commit_load(spark, out)
    return spark.read.parquet(warehouse.star_path(out, "cube"))
