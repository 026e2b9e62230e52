"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

# Largest row count a derived lookup table may have to be broadcast explicitly.
# Larger tables are joined with a shuffle join (and AQE may still broadcast them
# from runtime statistics).
BROADCAST_ROW_LIMIT = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage cuts and intermediate tables go there so that any executor can read
    them after another one is lost.  When the setting is unset, a local session
    gets a fresh temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="vitalcube-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's outputs."""
    return f"{shared_dir(spark)}/vitalcube-{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local checkpoint)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``row_limit`` rows.

    Counting stops early: only ``row_limit + 1`` rows are needed to decide.  Above the
    limit the frame is returned unhinted and Spark picks a shuffle join.
    """
    n = df.limit(row_limit + 1).count()
    return F.broadcast(df) if n <= row_limit else df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def side_by_side(job: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """``job`` for a handful of ``items`` at once, so that small Spark jobs share the cores instead of queueing."""
    with ThreadPoolExecutor(8) as pool:
        return list(pool.map(job, items))
