"""Streaming rule assessment of intake submissions.

Submissions land as Parquet files in a folder; a Structured Streaming query reads
them as they arrive, drops retried submissions with keyed streaming state, applies
the same rule stages as the batch job and appends one result per submission to a
Parquet table.  The query's checkpoint (offsets, the de-duplication state and the
sink's commit log) lets a stopped query resume without losing or repeating rows.

Retries may arrive arbitrarily late, so de-duplication keeps one small state entry
per submission id rather than expiring keys with a watermark; with the RocksDB state
store that state lives on executor disk and in the checkpoint, spread over the
shuffle partitions by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalcube.operators import rules

RESULT_COLUMNS = (
    "submission_id", "clinic_id", "received_at", "is_valid", "failed", "age_band", "bmi", "body_score",
    "cardio_score", "lifestyle_score", "risk_findings", "protective_findings",
)

_L, _D, _TS, _S = T.LongType(), T.DoubleType(), T.TimestampType(), T.StringType()

# Schema of an intake submission as delivered by the clinics.
INTAKE_SCHEMA = T.StructType([
    T.StructField("submission_id", _L), T.StructField("clinic_id", _L),
    T.StructField("submitted_at", _TS), T.StructField("received_at", _TS),
    T.StructField("form_version", _S), T.StructField("raw_age", _L),
    T.StructField("height_cm", _D), T.StructField("weight_kg", _D),
    *[T.StructField(n, _L) for n in (
        "Sex", "Education", "Income", "GenHlth", "HighBP", "HighChol", "CholCheck", "Smoker", "Stroke",
        "HeartDiseaseorAttack", "PhysActivity", "Fruits", "Veggies", "HvyAlcoholConsump", "AnyHealthcare",
        "NoDocbcCost", "DiffWalk",
    )],
    T.StructField("MentHlth", _D), T.StructField("PhysHlth", _D),
    T.StructField("note", _S),
])


def assessed_stream(source: DataFrame) -> DataFrame:
    """Rule results for a (streaming or batch) frame of submissions, one per
    submission id."""
    return rules.assess(source.dropDuplicates(["submission_id"])).select(*RESULT_COLUMNS)


def start_intake_assessment(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming assessment of submissions landing under ``landing_dir``.

    Results are appended to the Parquet table at ``output_dir``; progress and state
    are kept under ``checkpoint_dir`` (a folder shared by the cluster).  With
    ``available_now`` the query processes what has landed, in batches of
    ``files_per_trigger`` files, and stops; otherwise it runs every
    ``processing_time``.
    """
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    reader = spark.readStream.schema(INTAKE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    source = reader.parquet(landing_dir)
    writer = (
        assessed_stream(source).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(output_dir)


def read_assessments(spark: SparkSession, output_dir: str) -> DataFrame:
    """The results written so far (only committed batches are visible)."""
    return spark.read.parquet(output_dir)
