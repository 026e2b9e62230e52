"""The streaming intake assessment: one result per submission across batches and a
restart, equal to the batch assessment."""

import datetime as dt
import os
import tempfile

from vitalcube.plans.intake import rule_assessment
from vitalcube.streaming.intake import INTAKE_SCHEMA, read_assessments, start_intake_assessment

CODES = ("Sex", "Education", "Income", "GenHlth", "HighBP", "HighChol", "CholCheck", "Smoker", "Stroke",
         "HeartDiseaseorAttack", "PhysActivity", "Fruits", "Veggies", "HvyAlcoholConsump", "AnyHealthcare",
         "NoDocbcCost", "DiffWalk")


def _form(i, received_hours):
    # Made-up intake forms for the test; form 3 has an impossible age and a null answer.
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    row = {
        "submission_id": i, "clinic_id": 41017 if i % 2 else 7, "submitted_at": t0,
        "received_at": t0 + dt.timedelta(hours=received_hours), "form_version": "v1",
        "raw_age": 999 if i == 3 else 30 + i, "height_cm": 170.0, "weight_kg": 60.0 + 5 * i,
        "MentHlth": 2.0, "PhysHlth": 0.0, "note": None,
    }
    row.update({c: (1 if (i + k) % 3 == 0 else 0) for k, c in enumerate(CODES)})
    row["Education"], row["Income"], row["GenHlth"] = 4, 5, 2
    if i == 3:
        row["Smoker"] = None
    return row


def _land(spark, rows, folder):
    spark.createDataFrame(rows, INTAKE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_survives_restart_and_drops_late_retries(spark):
    base = tempfile.mkdtemp(prefix="intake-stream-")
    landing, out, ckpt = (os.path.join(base, n) for n in ("landing", "out", "ckpt"))
    first = [_form(i, i) for i in range(1, 6)] + [_form(2, 2)]
    _land(spark, first, landing)
    start_intake_assessment(spark, landing, out, ckpt, files_per_trigger=1).awaitTermination()
    assert read_assessments(spark, out).count() == 5
    # After the restart: new forms, plus a retry of form 4 arriving three days late.
    second = [_form(i, i) for i in range(6, 9)] + [_form(4, 72)]
    _land(spark, second, landing)
    start_intake_assessment(spark, landing, out, ckpt, files_per_trigger=1).awaitTermination()
    got = read_assessments(spark, out)
    assert got.count() == 8
    batch = rule_assessment(spark.createDataFrame(first + second, INTAKE_SCHEMA))
    key = lambda r: r.submission_id
    assert sorted(got.collect(), key=key) == sorted(batch.select(*got.columns).collect(), key=key)
    invalid = got.filter("submission_id = 3").first()
    assert not invalid.is_valid and invalid.failed[0] == "raw_age" and "Smoker" in invalid.failed
    # A run with nothing new adds nothing.
    start_intake_assessment(spark, landing, out, ckpt).awaitTermination()
    assert read_assessments(spark, out).count() == 8
