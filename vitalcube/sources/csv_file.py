"""Reading headed survey CSV exports: one file or a folder of files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalcube import presets
from vitalcube.functions.clean import to_code, to_measure
from vitalcube.session import broadcast_if_small, side_by_side

# A field after its comma: quoted, where a doubled quote stands for one, or plain.
FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


def require_path(spark: SparkSession, path: str) -> None:
    """Fail at once if nothing is stored under ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path):
        raise FileNotFoundError(f"survey CSV not found: {path}")


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, unquoted, as an array of texts."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)),
        lambda f: F.when(f.rlike('^".*"$'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of the stored file ``path``, of which no more than a buffer is read; None if it is empty."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    stored = jvm.org.apache.hadoop.fs.Path(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(stored)
    stream = stored.getFileSystem(conf).open(stored)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return line and line.removeprefix("\ufeff")


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """(file, names): the first line of each file under ``path`` that has one, split into fields."""
    # Only names are asked for, so the files are listed and not read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "_metadata.file_path").collect()
    lines = side_by_side(lambda f: (f.file_path, first_line(spark, f.path)), files)
    headers = spark.createDataFrame([x for x in lines if x[1] is not None], "file string, header string")
    return headers.select("file", csv_fields(F.col("header")).alias("names"))


def read_survey_csv(
    spark: SparkSession, path: str, columns: Sequence[str] = presets.SURVEY_COLUMNS, codes: Sequence[str] = presets.CODE_COLUMNS,
) -> DataFrame:
    """``columns`` of all headed CSV files under ``path``, one row per data line.

    Each file is read by its own header, so files may order their columns differently and hold
    others too.  Values that are not plain decimal numbers become null, as do fields missing at
    a line's end; blank lines are skipped.  The job fails for a missing path, a header without
    one of ``columns``, a line with surplus fields, and a fraction in one of ``codes``.
    """
    require_path(spark, path)
    headers = file_headers(spark, path)
    missing = F.array_except(F.array(*map(F.lit, columns)), "names")
    bad = headers.select("file", missing.alias("missing")).filter("size(missing) > 0").first()
    if bad:
        raise ValueError(f"{bad.file} lacks columns: {', '.join(bad.missing)}")
    places = headers.select(
        "file", F.size("names").alias("width"), F.array(*[F.array_position("names", c).cast("int") for c in columns]).alias("places"))
    # A separator and a quote that texts don't hold leave each line whole; the reader drops every file's header.
    whole_lines = {"header": True, "sep": "\x01", "quote": "", "recursiveFileLookup": True}
    lines = spark.read.schema("line string").options(**whole_lines).csv(path).select("line", F.col("_metadata.file_path").alias("file"))
    rows = lines.filter(F.trim("line") != "").join(broadcast_if_small(places), "file")
    fields = csv_fields(F.col("line"))
    # The one-row ``inline`` makes Spark split each line once, not once for every column.
    rows = rows.select("width", "places", F.inline(F.array(F.struct(fields.alias("fields")))))
    surplus = F.raise_error(F.concat(F.lit("surplus fields in a line: "), F.array_join("fields", ","))).cast("array<string>")
    rows = rows.select("places", F.inline(F.array(F.struct(F.when(F.size("fields") > F.col("width"), surplus).otherwise(F.col("fields")).alias("fields")))))
    texts = rows.select(*[F.try_element_at("fields", F.element_at("places", i + 1)).alias(c) for i, c in enumerate(columns)])
    return texts.select(*[(to_code if c in codes else to_measure)(c, T.StringType()).alias(c) for c in columns])
