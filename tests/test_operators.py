"""Operators on small frames built here, each against a brute-force answer."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalcube.operators import clean, cube, features, metrics, ordering, profile, star
from vitalcube.sources.csv_upload import parse_uploads


def _split_rows(spark, n=997):
    rows = [(i, float(i % 7 == 0) if i % 50 else None) for i in range(n)]
    rows += [(5, 0.0)] * 3  # repeated identical rows
    return spark.createDataFrame(rows, "id long, y double")


def _cube_rows(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(400):
        a = int(rng.integers(0, 3)) if rng.random() > 0.1 else None
        b = int(rng.integers(0, 2))
        c = int(rng.integers(0, 4)) if rng.random() > 0.05 else None
        y = float(rng.integers(0, 2)) if rng.random() > 0.1 else None
        rows.append((a, b, c, y))
    return rows, spark.createDataFrame(rows, "a long, b long, c long, y double")


def _brute_cube(rows, dims, support):
    out = {}
    for mask in itertools.product([False, True], repeat=len(dims)):
        groups = {}
        for r in rows:
            k = tuple(("ALL" if m else (None if r[i] is None else str(r[i]))) for i, m in enumerate(mask))
            groups.setdefault(k, []).append(r[-1])
        for k, ys in groups.items():
            if len(ys) >= support:
                known = [y for y in ys if y is not None]
                out[k] = (len(ys), float(sum(known)), sum(known) / len(known) if known else None)
    return out


@pytest.mark.parametrize("support", [1, 15, 60])
def test_iceberg_cubes_match_brute_force(spark, support):
    rows, df = _cube_rows(spark)
    want = _brute_cube(rows, ["a", "b", "c"], support)
    for fn in (cube.iceberg_cube, cube.iceberg_cube_pruned):
        got = {
            (r.a, r.b, r.c): (r.support, r.positive_count, r.diabetes_rate)
            for r in fn(df, ["a", "b", "c"], "y", support).collect()
        }
        assert got.keys() == want.keys()
        for k, (n, s, rate) in want.items():
            assert got[k][0] == n and got[k][1] == pytest.approx(s)
            assert (got[k][2] is None) == (rate is None) and (rate is None or got[k][2] == pytest.approx(rate))


def test_cube_rejects_non_positive_support(spark):
    _, df = _cube_rows(spark)
    with pytest.raises(ValueError):
        cube.iceberg_cube(df, ["a"], "y", 0)


def test_pairwise_correlation_matches_pandas(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=300)
    pdf = pd.DataFrame({"x": x, "y": 2 * x + rng.normal(size=300), "k": np.ones(300), "z": rng.normal(size=300)})
    pdf.loc[::7, "y"] = np.nan
    pdf.loc[::11, "z"] = None
    df = spark.createDataFrame(pdf)
    got = {(r.col_a, r.col_b): r.corr for r in profile.correlation_matrix(df, ["x", "y", "k", "z"]).collect()}
    assert len(got) == 16
    want = pdf.corr(min_periods=2)
    for a in ("x", "y", "z"):
        for b in ("x", "y", "z"):
            assert got[(a, b)] == pytest.approx(want.loc[a, b], abs=1e-9)
    # A constant column has no correlation, not even with itself.
    assert got[("k", "x")] is None and got[("k", "k")] is None


def test_median_impute_even_count(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    out = features.median_impute(train, train, ["v"]).collect()
    assert [r.v for r in out] == [1.0, 2.0, 3.0, 10.0, 2.5]


def test_standard_scale_laws(spark):
    df = spark.createDataFrame([(float(i),) for i in range(10)] + [(None,), (float("nan"),)], "v double")
    out = features.standard_scale(df, df, ["v"])
    stats = out.agg(F.avg("v"), F.stddev_pop("v"), F.count("v")).first()
    assert stats[0] == pytest.approx(0.0, abs=1e-12) and stats[1] == pytest.approx(1.0) and stats[2] == 10
    const = spark.createDataFrame([(4.0,), (4.0,)], "v double")
    assert [r.v for r in features.standard_scale(const, const, ["v"]).collect()] == [0.0, 0.0]


def test_quantile_bounds_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 102)] + [(float("nan"),)], "v double")
    row = clean.quantile_bounds(df, ["v"], 0.01, 0.99).first()
    assert (row.low, row.high) == (pytest.approx(2.0), pytest.approx(100.0))


def test_roc_auc_counts_ties_half(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (1, 0.1), (0, 0.7)]
    df = metrics.scored_rows(spark.createDataFrame(rows, "y long, p double"), "y", "p")
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    got = metrics.roc_auc(df).first()
    assert (got.positives, got.negatives) == (3, 3)
    assert got.roc_auc == pytest.approx(brute)


def test_roc_auc_null_without_both_classes(spark):
    df = metrics.scored_rows(spark.createDataFrame([(1, 0.3), (1, 0.6)], "y long, p double"), "y", "p")
    assert metrics.roc_auc(df).first().roc_auc is None


def test_best_threshold_f1_lowest_wins_ties(spark):
    rows = [(1, 0.99), (0, 0.01)]
    df = metrics.scored_rows(spark.createDataFrame(rows, "y long, p double"), "y", "p")
    got = metrics.best_threshold_f1(df).first()
    assert got.f1 == pytest.approx(1.0)
    assert got.threshold == pytest.approx(0.05) and got.grid_index == 0


def test_row_positions_follow_order_and_survive_partitioning(spark):
    rows = [(i % 13, 100 - i) for i in range(100)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(7)
    got = [(r.a, r.b, r.row_id) for r in star.assign_row_id(df, ["a", "b"]).collect()]
    want = [(a, b, i) for i, (a, b) in enumerate(sorted(rows))]
    assert sorted(got, key=lambda t: t[2]) == want


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(1)
    keys = rng.permutation(300).astype(float)
    pdf = pd.DataFrame({"k": keys, "v": rng.integers(0, 5, 300)})
    got = ordering.running_totals(spark.createDataFrame(pdf).repartition(4), "k", ["v"], ranges=5).toPandas()
    want = pdf.sort_values("k").assign(cum_v=lambda d: d.v.cumsum())
    merged = got.sort_values("k").reset_index(drop=True)
    assert merged.cum_v.tolist() == want.cum_v.tolist()
    down = ordering.running_totals(spark.createDataFrame(pdf), "k", ["v"], descending=True, ranges=3).toPandas()
    want_down = pdf.sort_values("k", ascending=False).assign(cum_v=lambda d: d.v.cumsum())
    assert down.sort_values("k", ascending=False).cum_v.tolist() == want_down.cum_v.tolist()


def test_build_dimension_first_appearance(spark):
    rows = [(0, 1, None), (1, 2, 3), (2, 1, None), (3, 0, 0), (4, 2, 3)]
    df = spark.createDataFrame(rows, "row_id long, a long, b long")
    got = [(r.k, r.a, r.b) for r in star.build_dimension(df, ["a", "b"], "k").orderBy("k").collect()]
    assert got == [(0, 1, None), (1, 2, 3), (2, 0, 0)]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (3.0,), (3.0,), (1.5,), (None,)], "v double")
    got = profile.histogram(df, ["v"], 3).orderBy("bin").collect()
    assert [(r.bin, r.n) for r in got] == [(1, 1), (2, 1), (3, 2)]
    const = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    one = profile.histogram(const, ["v"], 30).collect()
    assert [(r.bin, r.bin_low, r.bin_high, r.n) for r in one] == [(1, 2.0, 2.0, 2)]


def test_approx_cardinality_close_and_exact_for_small(spark):
    df = spark.range(50_000).select(F.col("id").alias("big"), (F.col("id") % 40).alias("small"))
    got = {r.column: r.n_distinct for r in profile.approx_cardinality(df).collect()}
    assert got["small"] == 40
    assert abs(got["big"] - 50_000) <= 0.05 * 50_000


def test_drop_incomplete_reports_dropped(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0), (float("nan"), 3.0), (4.0, 4.0)], "a double, b double")
    kept, report = clean.drop_incomplete(df, ["a", "b"])
    assert kept.count() == 2
    assert report.get["dropped"] == 2 and report.get["rows"] == 4


def test_select_features_names_every_missing_column(spark):
    df = spark.createDataFrame([(1.0,)], "Age double")
    with pytest.raises(ValueError, match="Sex.*Income|Income.*Sex"):
        clean.select_features(df, ["Age", "Sex", "Income"], None)


# Made-up CSV uploads for the test, including broken headers and lines.
UPLOADS = [
    (1, "a.csv", ["﻿Diabetes_binary, HighBP,HighChol,CholCheck,BMI,Smoker,Stroke,HeartDiseaseorAttack,"
                  "PhysActivity,Fruits,Veggies,HvyAlcoholConsump,AnyHealthcare,NoDocbcCost,GenHlth,MentHlth,"
                  "PhysHlth,DiffWalk,Sex,Age,Education,Income\r",
                  "1.0,1,0,1,\"27.5\",0,0,0,1,1,1,0,1,0,3,NaN,2,0,1,9,4,7\r",
                  "",
                  "1,1,0,1,27,0,0,0,1,1,1,0,1,0,3,5,2,0,1,9.5,4,7",
                  "1,1,0,1,27,0,0",
                  " 0 ,?,refused,1,1.0d,0,0,0,1,1,1,0,1,0,3,5,2,0,1,9,4,NA",
                  "# end of file"]),
    (2, "b.csv", ["diabetes_binary,HighBP,HighChol,CholCheck,BMI,Smoker,Stroke,HeartDiseaseorAttack,"
                  "PhysActivity,Fruits,Veggies,HvyAlcoholConsump,AnyHealthcare,NoDocbcCost,GenHlth,MentHlth,"
                  "PhysHlth,DiffWalk,Sex,Age,Education,Income",
                  "1,1,0,1,27,0,0,0,1,1,1,0,1,0,3,5,2,0,1,9,4,7"]),
]


def test_parse_uploads_accepts_quarantines_and_rejects(spark):
    rows = [(u, f, i + 1, line) for u, f, lines in UPLOADS for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "upload_id long, file_name string, line_no long, line string").withColumn(
        "uploaded_at", F.current_timestamp())
    parsed = parse_uploads(lines)
    accepted = {r.line_no: r for r in parsed.accepted.collect()}
    assert sorted(accepted) == [2, 6]
    assert accepted[2].BMI == 27.5 and accepted[2].MentHlth is None and accepted[2].Diabetes_binary == 1
    assert accepted[6].Diabetes_binary == 0 and accepted[6].HighBP is None and accepted[6].BMI is None
    assert accepted[6].Income is None
    assert sorted(r.line_no for r in parsed.quarantined.collect()) == [4, 5, 7]
    assert [r.upload_id for r in parsed.rejected_files.collect()] == [2]


def test_read_survey_csv_by_header_name(spark, scratch_dir):
    import os

    from vitalcube import presets
    from vitalcube.sources.csv_file import read_survey_csv

    cols = list(reversed(presets.SURVEY_COLUMNS))
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w") as f:
        f.write(",".join(cols) + "\n")
        f.write(",".join("2.0" if c == "Age" else ("oops" if c == "BMI" else "1") for c in cols) + "\n")
    row = read_survey_csv(spark, path).first()
    assert row.Age == 2.0 and row.BMI is None and row.Income == 1.0
    with pytest.raises(FileNotFoundError):
        read_survey_csv(spark, os.path.join(scratch_dir, "absent.csv"))


def test_curves_without_scored_rows(spark):
    rows = spark.createDataFrame([], "label long, score double, `Diabetes_binary` long")
    scored = metrics.scored_rows(rows, "label", "score")
    auc = metrics.roc_auc(scored).collect()
    assert [(r.positives, r.negatives, r.roc_auc) for r in auc] == [(0, 0, None)]
    curve = metrics.roc_curve(scored).collect()
    assert [(r.threshold, r.tp, r.fp) for r in curve] == [(float("inf"), 0, 0)]


def test_positions_over_many_ranges(spark):
    from vitalcube.operators.ordering import dense_positions

    df = spark.range(5000).selectExpr("(id * 7919) % 5000 as k", "id").repartition(7)
    rows = dense_positions(df, ["k", "id"], ranges=2000).collect()
    assert all(r.row_id == r.k for r in rows) and len(rows) == 5000
