"""Parsing survey CSV files that sites upload line by line.

Input: one row per physical line (upload_id, file_name, line_no, uploaded_at, line).
Each upload is one file whose line 1 is a header naming the survey columns in any
order.  Parsing is a set of column expressions plus one join of every data line to
its file's header positions, so files of any size and number parse in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.session import broadcast_if_small

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
BYTE_ORDER_MARK = "﻿"


@dataclass
class ParsedUploads:
    accepted: DataFrame
    quarantined: DataFrame
    rejected_files: DataFrame


def _text() -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(F.col("line"), "\r$", "")


def _field(raw: Column) -> Column:
    """Trim spaces, then drop one pair of enclosing double quotes."""
    return F.regexp_replace(F.trim(raw), '^"(.*)"$', "$1")


def _once(df: DataFrame, value: Column) -> DataFrame:
    """Add ``value`` as a column computed exactly once per row."""
    return df.select("*", F.inline(F.array(F.struct(value))))


def parse_uploads(
    lines: DataFrame,
    columns: Sequence[str] = presets.SURVEY_COLUMNS,
    codes: Sequence[str] = presets.CODE_COLUMNS,
) -> ParsedUploads:
    """Split uploaded lines into accepted typed rows, quarantined lines and rejected
    files.

    A file is rejected when its header lacks one of ``columns`` or repeats a name (or
    it has no header line).  Blank data lines are skipped.  A line is quarantined when
    its field count differs from the header's or a code column holds a non-integral
    number.  Fields that are not plain decimal numbers become NULL.
    """
    text = lines.withColumn("text", _text())
    names = F.transform(
        F.split(F.col("text"), ",", -1),
        lambda x: F.trim(F.regexp_replace(F.trim(x), "^" + BYTE_ORDER_MARK, "")),
    )
    headers = text.filter(F.col("line_no") == 1).select("upload_id", "file_name", names.alias("names"))
    missing = F.array_compact(F.array(*[
        F.when(F.array_position(F.col("names"), c) == 0, F.lit(c)) for c in columns
    ]))
    headers = headers.withColumns({
        "missing": missing,
        "repeated": F.size("names") != F.size(F.array_distinct("names")),
    }).withColumn(
        "reason",
        F.when(F.size("missing") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing", ",")))
        .when(F.col("repeated"), F.lit("repeated column name")),
    )
    uploads = lines.groupBy("upload_id").agg(F.first("file_name").alias("file_name"))
    rejected = uploads.join(headers.select("upload_id", "reason"), "upload_id", "left").select(
        "upload_id", "file_name", F.coalesce(F.col("reason"), F.lit("no header line")).alias("reason")
    ).filter(F.col("reason") != F.lit(""))
    rejected = rejected.join(headers.filter(F.col("reason").isNull()).select("upload_id"), "upload_id", "left_anti")

    code_set = set(codes)
    # Per accepted file: the header width, each survey column's 1-based field position,
    # and (name, position) of the code columns for the integrality check.
    good = headers.filter(F.col("reason").isNull()).select(
        "upload_id", F.size("names").alias("_vc_width"),
        F.array(*[F.array_position(F.col("names"), c).cast("int") for c in columns]).alias("_vc_pos"),
        F.array(*[
            F.struct(F.lit(c).alias("name"), F.array_position(F.col("names"), c).cast("int").alias("pos"))
            for c in columns if c in code_set
        ]).alias("_vc_code_slots"),
    )
    data = text.filter((F.col("line_no") > 1) & (F.trim(F.col("text")) != ""))
    data = data.join(broadcast_if_small(good), "upload_id", "inner")
    # Every field is cleaned and parsed once, as array transforms (one small piece of
    # code whatever the column count).  Each step goes through a one-row ``inline``:
    # without it the optimizer would inline the parsed arrays into every column and
    # filter that reads them, parsing each line dozens of times.
    fields = F.transform(F.split(F.col("text"), ",", -1), _field)
    data = _once(data, fields.alias("_vc_fields"))
    data = _once(data, F.transform("_vc_fields", lambda f: F.when(f.rlike(PLAIN_NUMBER), f.cast("double"))).alias("_vc_nums"))

    def num_at(pos: Column) -> Column:
        return F.try_element_at(F.col("_vc_nums"), pos)

    fractional = F.filter("_vc_code_slots", lambda x: num_at(x["pos"]) != F.floor(num_at(x["pos"])))
    width_ok = F.size("_vc_fields") == F.col("_vc_width")
    data = data.withColumn(
        "_vc_reason",
        F.when(~width_ok, F.lit("field count differs from header")).when(
            F.size(fractional) > 0, F.concat(F.lit("non-integral "), F.element_at(fractional, 1)["name"])
        ),
    )
    accepted = data.filter(F.col("_vc_reason").isNull()).select(
        "upload_id", "line_no",
        *[
            (num_at(F.element_at("_vc_pos", i + 1)).cast("long") if c in code_set
             else num_at(F.element_at("_vc_pos", i + 1))).alias(c)
            for i, c in enumerate(columns)
        ],
    )
    quarantined = data.filter(F.col("_vc_reason").isNotNull()).select(
        "upload_id", "file_name", "line_no", F.col("_vc_reason").alias("reason"), F.col("line")
    )
    return ParsedUploads(accepted, quarantined, rejected)
