"""Findings of intake forms, curves and thresholds, densities and distinct counts, each worked out a second way."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from vitalcube.operators import metrics, profile

MEDICAL = ("HighBP", "HighChol", "Stroke", "HeartDiseaseorAttack")
HABITS = ("Smoker", "HvyAlcoholConsump", "PhysActivity", "Fruits", "Veggies")


def _findings(spark, flags, rule):
    rows = [(*x, bmi) for x in itertools.product((0, 1), repeat=len(flags)) for bmi in (24.9, 25.0, 30.0, None)]
    rows += [(None, *rows[0][1:]), (*rows[-2][: len(flags) - 1], None, 31.0)]
    frame = spark.createDataFrame(rows, ", ".join(f"{f} long" for f in flags) + ", bmi double")
    return {tuple(r[: len(flags) + 1]): (r.finding, r.kind) for r in frame.select("*", *[c.alias(n) for c, n in zip(rule(F.col("bmi")), ("finding", "kind"))]).collect()}


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(4)
    rows = [(float(rng.integers(0, 20)) / 20, int(rng.random() < 0.4)) for _ in range(300)]
    return rows, spark.createDataFrame([(s, float(y)) for s, y in rows], "score double, label double")


def test_precision_and_recall_at_every_score(scored):
    rows, frame = scored
    positives, before, average = sum(y for _, y in rows), 0.0, 0.0
    want = {}
    for t in sorted({s for s, _ in rows}, reverse=True):
        hits = [y for s, y in rows if s >= t]
        precision, recall = sum(hits) / len(hits), sum(hits) / positives
        average, before = average + (recall - before) * precision, recall
        want[t] = (sum(hits), len(hits) - sum(hits), precision, recall)
    got = metrics.pr_curve(frame).collect()
    assert {r.threshold: tuple(r[1:5]) for r in got} == {t: pytest.approx(v) for t, v in want.items()}
    assert [r.average_precision for r in got] == pytest.approx([average] * len(got))


def test_youden_threshold(spark, scored):
    rows, frame = scored
    p = sum(y for _, y in rows)
    n = len(rows) - p
    gain = lambda t: sum(n if y else -p for s, y in rows if s >= t)
    best = max([math.inf, *{s for s, _ in rows}], key=lambda t: (gain(t), t))
    got = metrics.best_threshold_youden(frame).first()
    assert (got.threshold, got.youden_j) == (best, pytest.approx(gain(best) / (p * n)))
    # Scores that rank the classes the wrong way round leave infinity as the best threshold.
    assert metrics.best_threshold_youden(spark.createDataFrame([(0.1, 1.0), (0.9, 0.0)], "score double, label double")).first().threshold == math.inf
    assert metrics.best_threshold_youden(frame.filter("label = 1")).first().asDict() == {**dict.fromkeys(got.asDict()), "criterion": "youden"}


def test_density_is_the_full_sum(spark):
    rng = np.random.default_rng(5)
    groups = {0: np.r_[rng.normal(30, 2, 400), 2000.0], 1: rng.normal(35, 5, 300)}
    rows = [(float(x), float(y)) for y, xs in groups.items() for x in xs] + [(None, 1.0), (float("nan"), 0.0), (3.0, None)]
    got = profile.kernel_density(spark.createDataFrame(rows, "BMI double, y double"), "BMI", "y", 150).collect()
    assert sorted((r.label, r.point) for r in got) == [(y, i) for y in (0, 1) for i in range(150)]
    for r in got:
        xs = groups[r.label]
        h = xs.std(ddof=1) * len(xs) ** -0.2
        assert r.x == pytest.approx(np.linspace(xs.min() - 3 * h, xs.max() + 3 * h, 150)[r.point])
        assert r.density == pytest.approx(np.exp(-(((r.x - xs) / h) ** 2) / 2).sum() / (len(xs) * h * math.sqrt(2 * math.pi)), rel=1e-9)


@pytest.mark.parametrize("few", [0, 50, 10_000])
def test_distinct_values(spark, few):
    rows = [(i, i % 7, [0.0, -0.0, 1.5, float("nan"), None][i % 5], f"t{i % 90}" if i % 3 else None, None) for i in range(400)]
    frame = spark.createDataFrame(rows, "a long, b int, c double, d string, e long")
    got = {r.column: r.n_distinct for r in profile.cardinality(frame, few=few).collect()}
    assert got == {"a": 400, "b": 7, "c": 2, "d": 60, "e": 0}


def test_curves_and_areas_share_points_counted_once(spark):
    scored = spark.createDataFrame([(i % 3 % 2, i % 7 / 7) for i in range(60)], "label long, score double")
    points = metrics.curve_points(scored)
    for measure in (metrics.roc_auc, metrics.roc_curve, metrics.pr_curve, metrics.best_threshold_youden):
        assert sorted(measure(scored, points=points).collect()) == sorted(measure(scored).collect())
