"""The incremental star load: one row per response over loads, restarts and repeated batches."""

import datetime as dt
import os
import tempfile

import pytest

from vitalcube import presets
from vitalcube.operators import metrics, star

BOUNDS = {"BMI": (18.0, 40.0), "MentHlth": (None, 30.0)}


def _response(i, **answers):
    # Made-up survey answers for the test.
    row = {c: float((i + k) % 2) for k, c in enumerate(presets.SURVEY_COLUMNS)}
    return {"response_id": i, "loaded_at": dt.datetime(2015, 1, 1) + dt.timedelta(days=i), **row, "BMI": 20.0 + i, **answers}


RESPONSES = [_response(i, Age=float(i % 4 + 1)) for i in range(1, 9)] + [
    _response(9, BMI=95.0), _response(10, MentHlth=88.0), _response(11, Income=None), _response(12, PhysHlth=float("nan"))]
# Responses 2 and 11 are sent again, long after they first came.
ARRIVALS = RESPONSES + [RESPONSES[1], RESPONSES[10]]


def test_quality_by_group_equals_counting_rows_and_pairs(spark):
    scored = [("a", 1, 0.9), ("a", 0, 0.5), ("a", 1, 0.5), ("a", 0, 0.1), ("a", 1, 0.2), (None, 1, 0.4), (None, 1, 0.7)]
    got = {r.g: r for r in metrics.quality_by_group(spark.createDataFrame(scored, "g string, label long, score double"), 0.5, ["g"]).collect()}
    assert len(got) == 2
    for g, r in got.items():
        pos, neg = ([s for h, y, s in scored if h == g and y == label] for label in (1, 0))
        counts = [sum(s >= 0.5 for s in pos), sum(s >= 0.5 for s in neg), sum(s < 0.5 for s in pos), sum(s < 0.5 for s in neg)]
        assert [r.tp, r.fp, r.fn, r.tn] == counts and r.accuracy == pytest.approx((counts[0] + counts[3]) / sum(counts))
        pairs = [(p > n) + (p == n) / 2 for p in pos for n in neg]
        assert r.roc_auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
