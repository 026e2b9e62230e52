"""Reading the raw tables of the survey warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_TS = T.TimestampType()

SURVEY_UPLOAD_LINES_SCHEMA = T.StructType([
    T.StructField("upload_id", _L),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", _L),
    T.StructField("uploaded_at", _TS),
    T.StructField("line", T.StringType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table ``name`` stored under ``root``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def survey_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_responses")


def intake_submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "intake_submissions")


def model_params(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_params")


def operating_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "operating_points")


def survey_upload_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_upload_lines", SURVEY_UPLOAD_LINES_SCHEMA)
