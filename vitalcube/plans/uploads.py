"""Ingesting uploaded survey CSV files into a typed table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.operators import star
from vitalcube.plans.warehouse import load_star
from vitalcube.session import broadcast_if_small, new_work_dir
from vitalcube.sources import tables
from vitalcube.sources.csv_upload import parse_uploads

log = logging.getLogger(__name__)


# Sites type their files by hand, so more of their measures are out of range than in the survey extract.
UPLOAD_LOW, UPLOAD_HIGH = 0.05, 0.95


def ingest_uploads(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse ``survey_upload_lines`` (read with an explicit schema); write accepted
    rows, quarantined lines (with reason) and rejected files (with reason) as tables
    under ``out_dir``; return the accepted rows."""
    return ingest_lines(tables.survey_upload_lines(spark, root), out_dir or new_work_dir(spark, "uploads"))


def ingest_lines(lines: DataFrame, out: str) -> DataFrame:
    """The accepted rows of uploaded ``lines``; these, quarantined lines and rejected files are stored under ``out``."""
    spark, parsed = lines.sparkSession, parse_uploads(lines)
    parsed.rejected_files.write.parquet(f"{out}/rejected_files")
    parsed.quarantined.write.parquet(f"{out}/quarantined_lines")
    parsed.accepted.write.parquet(f"{out}/accepted")
    rejected = spark.read.parquet(f"{out}/rejected_files").count()
    quarantined = spark.read.parquet(f"{out}/quarantined_lines").count()
    log.warning("uploads: %s files rejected, %s lines quarantined", rejected, quarantined)
    return spark.read.parquet(f"{out}/accepted")


def same_files(lines: DataFrame) -> DataFrame:
    """upload_id and ``first_upload``, the smallest upload of the same file: equal in name and in every line."""
    hashes = [F.bit_xor(F.xxhash64(*columns)) for columns in (("line_no", "line"), ("line", "line_no"))]
    files = lines.groupBy("upload_id").agg(F.struct(F.min("file_name"), F.count("*"), *hashes).alias("file"))
    firsts = files.groupBy("file").agg(F.min("upload_id").alias("first_upload"))
    return files.join(firsts, "file").select("upload_id", "first_upload")


def load_uploads(
    spark: SparkSession, root: str, warehouse_root: str | None = None, out_dir: str | None = None,
    low_q: float = UPLOAD_LOW, high_q: float = UPLOAD_HIGH, apply_winsorize: bool = True,
) -> DataFrame:
    """Load the survey files that sites uploaded as a star, each file once however often it was uploaded.

    Returns the stored star joined back.  Under ``out_dir`` are stored: accepted rows, quarantined lines
    and rejected files with reasons, and ``uploads``, which tells for each upload whether it was loaded,
    repeats an earlier one or was rejected.
    """
    out, lines = out_dir or new_work_dir(spark, "uploads"), tables.survey_upload_lines(spark, root)
    same_files(lines).write.parquet(f"{out}/files")
    files = spark.read.parquet(f"{out}/files")
    accepted = ingest_lines(lines.join(broadcast_if_small(files.filter("upload_id = first_upload").select("upload_id")), "upload_id", "left_semi"), out)
    rejected = spark.read.parquet(f"{out}/rejected_files").select(F.col("upload_id").alias("first_upload"), "reason")
    outcome = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("upload_id") != F.col("first_upload"), "repeated").otherwise("loaded")
    files.join(rejected, "first_upload", "left").select("upload_id", "first_upload", outcome.alias("outcome"), "reason").write.parquet(f"{out}/uploads")
    numbered = star.assign_row_id(accepted, ["upload_id", "line_no"], presets.FACT_ID)
    return load_star(numbered, warehouse_root, apply_winsorize=apply_winsorize, low_q=low_q, high_q=high_q)
