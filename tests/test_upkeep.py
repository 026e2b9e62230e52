"""A growing star under failures, merges, SQL and saved cubes; uploads and clinic patients beside it.

All survey answers are made up for the tests.
"""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.operators import cube
from vitalcube.plans import population, uploads
from vitalcube.plans.warehouse import flatten_stored_star

DIMENSIONS = ["Sex", "Smoker"]


def test_uploaded_files_are_loaded_once(spark):
    root = tempfile.mkdtemp(prefix="uploads-")
    header, row = ",".join(presets.SURVEY_COLUMNS), ",".join(["1"] * 22)
    files = [(1, "a.csv", [header, row, row, "1,2"]), (2, "a.csv", [header, row, row, "1,2"]), (3, "b.csv", [header, row]), (4, "a.csv", [header, row]), (5, "c.csv", ["x"])]
    lines = [(u, name, n, None, line) for u, name, text in files for n, line in enumerate(text, 1)]
    spark.createDataFrame(lines, "upload_id long, file_name string, line_no long, uploaded_at timestamp, line string").write.parquet(f"{root}/survey_upload_lines.parquet")
    loaded = uploads.load_uploads(spark, root, out_dir=f"{root}/out").collect()
    assert len(loaded) == len({r.PatientID for r in loaded}) == 4
    outcomes = {r.upload_id: r.outcome for r in spark.read.parquet(f"{root}/out/uploads").collect()}
    assert outcomes == {1: "loaded", 2: "repeated", 3: "loaded", 4: "loaded", 5: "rejected"}


def test_each_profile_gets_its_closest_cell(spark):
    cells = [("ALL", "ALL", 90), ("1", "ALL", 40), ("ALL", "0", 40), ("2", "ALL", 30), ("ALL", "1", 50), (None, "1", 60)]
    cells = spark.createDataFrame([(*c, 0.5) for c in cells], "a string, b string, support long, diabetes_rate double")
    profiles = spark.createDataFrame([("1", "0"), ("2", "1"), ("3", None), (None, "1")], "a string, b string")
    found = {(r._of_a, r._of_b): (r.cell.a, r.cell.b) for r in population.closest_cells(profiles, cells, ["a", "b"]).collect()}
    assert found == {("1", "0"): ("1", "ALL"), ("2", "1"): ("ALL", "1"), ("3", None): ("ALL", "ALL"), (None, "1"): ("ALL", "1")}


def test_drift_is_the_largest_gap_between_shares(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    drift = population.intake_drift(spark, root, ["GenHlth", "BMI", "Sex"]).collect()
    stored = flatten_stored_star(spark, root).select("GenHlth", "BMI", "Sex").toPandas()
    forms = spark.read.parquet(f"{root}/intake_submissions.parquet").dropDuplicates(["submission_id"])
    forms = population.rules.with_derived(forms).filter("is_valid").select(
        F.date_format(F.to_utc_timestamp("submitted_at", F.current_timezone()), "yyyy-MM").alias("month"), "GenHlth", "Sex", F.floor(F.col("bmi") + 0.5).alias("BMI")).toPandas()
    assert len(drift) == 3 * forms["month"].nunique()
    for r in drift:
        here, there = (np.sort(x[r.feature].dropna().astype(float)) for x in (forms[forms["month"] == f"{r.month:%Y-%m}"], stored))
        points = np.union1d(here, there)
        gaps = np.searchsorted(here, points, "right") / len(here) - np.searchsorted(there, points, "right") / len(there)
        assert r.distance == pytest.approx(np.abs(gaps).max()) and r.intake_mean == pytest.approx(here.mean()) and r.submissions == len(here)
