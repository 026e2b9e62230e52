"""The stored star schema: one Parquet table per star table under a warehouse root.

A warehouse root either holds the tables directly, or holds loads under ``_loads/``.  A load is
a folder with all six tables, committed by a marker file once it is whole; a load that failed half
way is never seen.  Readers see the rows of all committed loads together, but for those that a
later load replaces, so a star can grow load by load, be merged into one load, or be loaded anew,
and readers find a whole star at any time.  Nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from vitalcube import presets
from vitalcube.session import side_by_side

STAR_TABLES = (*presets.STAR_DIMENSIONS, presets.FACT_TABLE)

LOADS = "_loads"
COMMITTED = "_COMMITTED"
REPLACES = "_REPLACES"  # names of the loads that this one stands for
MERGED = "_MERGED"  # it holds just their rows


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_lines(spark: SparkSession, path: str, lines: Collection[str] = ()) -> None:
    """A small text file, or an empty marker."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray("\n".join(lines).encode()))
    out.close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """The lines of a small text file; none if it is missing."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()


def new_load_dir(root: str, key: str = "") -> str:
    """A fresh folder for one load under ``root``; names sort by load time and end in ``key``."""
    return f"{load_path(root, f'{time.time_ns():020d}-{uuid.uuid4().hex[:8]}')}{'.' if key else ''}{key}"


def load_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{LOADS}/{name}"


def commit_load(spark: SparkSession, load_dir: str, replaces: Collection[str] = (), merged: bool = False) -> None:
    """Mark a load complete: readers see it from now on, and no longer those that it ``replaces``."""
    if replaces:
        write_lines(spark, f"{load_dir}/{REPLACES}", sorted(replaces))
    if merged:
        write_lines(spark, f"{load_dir}/{MERGED}")
    write_lines(spark, f"{load_dir}/{COMMITTED}")


def _loads_with(spark: SparkSession, root: str, marker: str) -> list[str]:
    fs, pattern, _ = _fs(spark, f"{load_path(root, '*')}/{marker}")
    return sorted(found.getPath().getParent().getName() for found in fs.globStatus(pattern) or ())


def committed_loads(spark: SparkSession, root: str) -> list[str]:
    """Names of all committed loads of ``root``, oldest first."""
    return _loads_with(spark, root, COMMITTED)


def live_loads(spark: SparkSession, root: str) -> list[str]:
    """Names of the loads that readers see, oldest first."""
    committed = committed_loads(spark, root)
    replaced = {name for load in set(_loads_with(spark, root, REPLACES)).intersection(committed) for name in read_lines(spark, f"{load_path(root, load)}/{REPLACES}")}
    return [load for load in committed if load not in replaced]


def merged_from(spark: SparkSession, root: str, load: str) -> set[str]:
    """The loads whose rows ``load`` holds merged; none if it brought rows of its own."""
    path = load_path(root, load)
    fs, marker, _ = _fs(spark, f"{path}/{MERGED}")
    return set(read_lines(spark, f"{path}/{REPLACES}")) if fs.exists(marker) else set()


def load_stored(spark: SparkSession, root: str, key: str) -> bool:
    """Whether a load with this ``key`` was ever committed."""
    return any(name.endswith(f".{key}") for name in committed_loads(spark, root))


def current_root(spark: SparkSession, root: str) -> str:
    """The latest committed load of ``root``, or ``root`` itself when it holds none."""
    committed = committed_loads(spark, root)
    return load_path(root, committed[-1]) if committed else root


def star_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_star_table(spark: SparkSession, root: str, name: str, require_rows: bool = True, loads: Sequence[str] | None = None) -> DataFrame:
    """One stored table over all live loads of ``root``, or over ``loads``; fail if it is missing or (when required) empty."""
    live = live_loads(spark, root) if loads is None else loads
    try:
        df = spark.read.parquet(*[star_path(load_path(root, load), name) for load in live] or [star_path(root, name)])
    except AnalysisException as exc:
        raise FileNotFoundError(f"warehouse table {name} is missing under {root}") from exc
    if require_rows and df.isEmpty():
        raise ValueError(f"warehouse table {name} under {root} is empty")
    return df


def read_star(spark: SparkSession, root: str, require_rows: bool = True) -> tuple[DataFrame, dict]:
    """The stored fact and dimensions as (fact, {name: (frame, key, attributes)})."""
    loads = live_loads(spark, root)
    tables = dict(zip(STAR_TABLES, side_by_side(lambda name: read_star_table(spark, root, name, require_rows, loads), STAR_TABLES), strict=True))
    return tables[presets.FACT_TABLE], {name: (tables[name], key, attrs) for name, (key, attrs) in presets.STAR_DIMENSIONS.items()}


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write one table; fails if a table of that name is already there."""
    path = star_path(root, name)
    df.write.parquet(path)
    return path


def stored_bytes(spark: SparkSession, files: Collection[str]) -> int:
    """Size of the given stored files."""
    return sum(fs.getFileStatus(path).getLen() for fs, path, _ in (_fs(spark, f) for f in files))
