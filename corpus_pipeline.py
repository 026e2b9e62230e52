"""From raw documents to packed training sequences.

Every stage is written as Parquet and read again by the next, so a lost executor costs at most
one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube.llm.decontamination import without_benchmark_items
from vitalcube.llm.language import fit_languages, with_known_language
from vitalcube.llm.near_duplicates import one_of_each_group
from vitalcube.llm.packing import default_tokenizer, pack_documents
from vitalcube.llm.personal_data import fit_spans, redact
from vitalcube.session import new_work_dir
from vitalcube.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters or without a leading language."""
    return with_known_language(docs, fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table."""
    return without_benchmark_items(docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters anew."""
    clean = redact(docs, fit_spans(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences, a row per piece."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in a row over the documents in folder ``root``."""
    docs, folder = read_table(spark, root, "documents"), new_work_dir(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
