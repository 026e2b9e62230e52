"""CSV exports, yearly cube changes, saved cubes, model sets and model comparison."""

import gzip
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalcube import presets
from vitalcube.operators import cube
from vitalcube.plans import warehouse
from vitalcube.sources.csv_file import csv_fields, read_survey_csv

COLUMNS = ["Diabetes_binary", "BMI"]


@pytest.fixture
def exports(tmp_path):
    def write(**files):
        for name, text in files.items():
            (tmp_path / f"{name}.csv").write_text(text)
        return str(tmp_path)
    return write


def values(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_export_is_read_by_its_own_header(spark, exports):
    path = exports(
        a='BMI,"note, long",Diabetes_binary\n22.5,"say ""hi"", ok",1\n\n 30 ,x\\,0\r\n1.0d,,1\n',
        b="Diabetes_binary,BMI\n0,NaN\n1\n",
    )
    assert values(read_survey_csv(spark, path, COLUMNS)) == sorted([(1, 22.5), (0, 30.0), (1, None), (0, None), (1, None)], key=str)


@pytest.mark.parametrize(("text", "message"), [
    ("BMI,Age\n1,2\n", "Diabetes_binary"), ("BMI,Diabetes_binary\n1,1,\n", "surplus"), ("BMI,Diabetes_binary\n1,0.5\n", "non-integral")])
def test_a_broken_export_fails(spark, exports, text, message):
    with pytest.raises(Exception, match=message):
        read_survey_csv(spark, exports(a=text), COLUMNS).collect()


def test_a_missing_path_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_survey_csv(spark, str(tmp_path / "none"))


def test_fields_keep_empty_ends(spark):
    row = spark.createDataFrame([(',"",a"b,',)], "line string").select(csv_fields(F.col("line"))).first()
    assert row[0] == ["", "", 'a"b', ""]


def test_cube_change_equals_counting_every_cell(spark):
    rng = np.random.default_rng(1)
    rows = [(int(p), *[None if v == 2 else int(v) for v in (a, b)], None if y == 2 else int(y)) for p, a, b, y in rng.integers(0, 3, (60, 4))]
    df = spark.createDataFrame(rows, "period int, a int, b int, y int")
    found = cube.cube_change(df, ["a", "b"], {"old": F.col("period") == 0, "new": F.col("period") == 1}, "y", 4)
    expected = set()
    for rolled in itertools.product((True, False), repeat=2):
        name = lambda r: tuple("ALL" if up else None if v is None else str(v) for up, v in zip(rolled, r[1:3]))
        for cell in {name(r) for r in rows if r[0] < 2}:
            sizes, rates = [], []
            for period in (0, 1):
                labels = [r[3] for r in rows if r[0] == period and name(r) == cell]
                known = [y for y in labels if y is not None]
                sizes.append(len(labels))
                rates.append(round(sum(known) / len(known), 9) if known else None)
            if max(sizes) >= 4:
                expected.add((*cell, *sizes, *rates))
    assert {(r.a, r.b, r.support_old, r.support_new, *[x if x is None else round(x, 9) for x in (r.rate_old, r.rate_new)]) for r in found.collect()} == expected


def test_a_saved_cube_replaces_the_earlier_one(spark, data_dir, tmp_path):
    root, table = os.path.join(data_dir, "sf0.001"), str(tmp_path / "cube")
    warehouse.save_warehouse_cube(spark, root, table, ["Age", "Sex"], 50)
    second = warehouse.save_warehouse_cube(spark, root, table, ["Smoker"], 10)
    assert second.columns == ["Smoker", "support", "positive_count", "diabetes_rate"]
    for dimensions, support in (([], 10), (["nothing"], 10), (["Age"], 0)):
        with pytest.raises(ValueError):
            warehouse.save_warehouse_cube(spark, root, table, dimensions, support)
    assert values(warehouse.saved_cube(spark, table)) == values(second)
    assert warehouse.save_warehouse_cube(spark, root, table, ["Smoker"], 10**9).columns == second.columns


def test_model_sets_use_train_statistics(spark, data_dir):
    rows = warehouse.warehouse_model_sets(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    train = rows[rows.split == "train"]
    for c in presets.DEFAULT_MEASURES:
        assert abs(train[f"lr_{c}"].mean()) < 1e-9 and abs(train[f"lr_{c}"].std(ddof=0) - 1) < 1e-9
        assert rows[f"rf_{c}"].notna().all()
        assert rows[f"rf_{c}"].between(train[f"rf_{c}"].min(), train[f"rf_{c}"].max()).all()


def test_models_beside_groups(spark, data_dir):
    found = warehouse.warehouse_models_by_group(
        spark, os.path.join(data_dir, "sf0.001"), dimensions=["Sex", "Smoker"], min_support=20, which=("logistic",), threshold=0.0).toPandas()
    assert len(found) and (found.n <= found.support).all() and (found.threshold == 0).all()
    assert (found.pred_label_rate[found.n > 0] == 1).all()


def test_groups_are_joined_to_stored_predictions(spark, data_dir, tmp_path):
    found = warehouse.warehouse_models_by_group(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "models"), dimensions=["Sex"], min_support=1, which=["logistic"])
    stored = spark.read.parquet(str(tmp_path / "models/reports/predictions/logistic"))
    assert {(r.Sex, r.n) for r in found.collect()} == {(r.Sex, r.n) for r in stored.collect()}


def test_headers_of_compressed_marked_and_empty_files(spark, tmp_path):
    names = ",".join(presets.SURVEY_COLUMNS)
    values = ",".join("1" for _ in presets.SURVEY_COLUMNS)
    (tmp_path / "a b.csv.gz").write_bytes(gzip.compress(f"{names}\n{values}\n".encode()))
    (tmp_path / "marked.csv").write_bytes(f"\ufeff{names}\r\n{values}\r\n".encode())
    (tmp_path / "empty.csv").write_bytes(b"")
    assert [set(r) for r in read_survey_csv(spark, str(tmp_path)).collect()] == [{1}, {1}]
