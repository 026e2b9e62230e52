"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import math
import os

import duckdb
import pytest

from vitalcube.plans import evaluation, intake, profiling, survey, warehouse
from vitalcube.plans.preparation import survey_class_weights
from vitalcube.plans.sql import reference_sql

JOBS = {
    "class_weights": survey_class_weights,
    "class_balance": profiling.survey_class_balance,
    "iceberg_total": survey.survey_total,
    "iceberg_cube": survey.survey_cube,
    "iceberg_groups": survey.survey_groups,
    "value_distribution": profiling.survey_value_distribution,
    "crosstab_by_target": profiling.survey_crosstab,
    "age_band": intake.intake_age_bands,
    "derive_bmi": intake.intake_bmi,
    "body_score": intake.intake_body_scores,
    "cardio_score": intake.intake_cardio_scores,
    "lifestyle_score": intake.intake_lifestyle_scores,
    "validate_intake": intake.intake_validation,
    "score_logistic": evaluation.logistic_scores,
    "confusion_matrix": evaluation.logistic_confusion,
    "classification_metrics": evaluation.logistic_metrics,
    "roc_auc": evaluation.logistic_roc_auc,
    "operating_point_lookup": evaluation.operating_points_table,
    "star_integrity": warehouse.stored_star_integrity,
    "flatten_star": warehouse.flatten_stored_star,
    "quantile_bounds": survey.measure_bounds,
    "group_prediction_stats": evaluation.logistic_group_stats,
    "describe_numeric": profiling.survey_describe,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_every_statement_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    rel = con.execute(reference_sql()[name])
    want_cols = [d[0] for d in rel.description]
    want = _sorted(rel.fetchall())
    df = JOBS[name](spark, root)
    assert df.columns == want_cols
    assert _sorted(df.collect()) == want
