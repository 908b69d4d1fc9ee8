"""Training, scoring, streaming and explanation invariants.

These tests store a baseline and an explainer fitted with few boosting
rounds, so that they run in seconds; the jobs then reuse those stored
models. The registered jobs use the full presets.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from scoreflow.operators import learners as L
from scoreflow.operators import requests as RQ
from scoreflow.plans import features, scoring, training
from scoreflow.streaming import score_stream

FAST = L.BASELINE.with_rounds(8)


@pytest.fixture(scope="module")
def trained(spark, sf01):
    run = training.train_baseline_run(spark, sf01, force_rebuild=True, preset=FAST)
    return run


def test_baseline_metrics_and_folds(spark, sf01, trained):
    (m,) = training.train_baseline(spark, sf01).collect()
    assert m.cv_folds == 3 and m.model == "gbt_hist"
    assert m.validation_roc_auc == m.cv_auc_mean
    assert m.cv_auc_mean > 0.55
    mean = sum(m.cv_auc_scores) / 3
    std = math.sqrt(sum((s - mean) ** 2 for s in m.cv_auc_scores) / 3)
    assert m.cv_auc_std == pytest.approx(std)
    folds = training.cross_validate_folds(spark, sf01).orderBy("fold").collect()
    assert [f.auc for f in folds] == m.cv_auc_scores
    assert sum(f.heldout_rows for f in folds) == m.cv_rows_used


def test_model_schema_matches_feature_table(spark, sf01, trained):
    schema = training.model_input_schema(spark, sf01).orderBy("position").collect()
    flat = training.training_feature_table(spark, sf01)
    assert [r.feature for r in schema] == training.model_features(flat)
    assert {r.expected_feature_count for r in schema} == {len(schema)}


def test_missing_model_fails(spark, tmp_path):
    with pytest.raises(training.ModelMissingError):
        training.load_model(spark, str(tmp_path / "nothing"))


@pytest.mark.parametrize("job", [scoring.score_test_applications, scoring.score_request_batch, score_stream.score_request_stream, training.model_schema])
def test_serving_needs_the_named_model(spark, sf01, tmp_path, job):
    place = {} if job is training.model_schema else {"raw_dir": sf01}
    with pytest.raises(training.ModelMissingError):
        job(spark, **place, model_path=str(tmp_path / "nothing"))


def test_submission_by_key_and_reload(spark, sf01, trained):
    sub = scoring.score_test_applications(spark, sf01)
    template = spark.read.parquet(f"{sf01}/sample_submission.parquet")
    assert sub.count() == template.count()
    probs = [r.TARGET for r in sub.collect()]
    assert all(p is None or 0.0 <= p <= 1.0 for p in probs)
    model = training.load_model(spark, training.baseline_model_path(spark, sf01))
    again = scoring.score_applications(model, features.stored_feature_tables(spark, sf01)[1])
    joined = sub.join(again, "SK_ID_CURR").where(F.abs(F.col("TARGET") - F.col("probability")) > 1e-12)
    assert joined.count() == 0


def test_record_parsing(spark):
    # Made-up records for the test: features a and b, an unknown key z, a bad value.
    records = RQ.distinct_records(
        spark.createDataFrame(
            [(1, 0, '{"b": 2, "z": 9}'), (1, 1, '{"a": "0.5"}'), (2, 0, '{"a": "x"}'), (2, 0, '{"a": "x"}'), (3, 0, '{"a": " NaN", "b": "nan"}'), (4, 0, "a=1"), (5, 0, None)],
            "request_id bigint, record_no int, payload string",
        )
    )
    frame = {(r.request_id, r.record_no): (r.a, r.b, r.error) for r in RQ.input_frame(records, ["a", "b"]).collect()}
    assert frame[(1, 0)] == (None, 2.0, None)
    assert frame[(1, 1)] == (0.5, None, None)
    assert frame[(2, 0)] == (None, None, "a")
    assert frame[(3, 0)] == (None, None, "a")
    assert frame[(4, 0)] == (None, None, "payload") and frame[(5, 0)] == (None, None, None)
    features = spark.createDataFrame([("a",), ("b",)], "feature string")
    statuses = {(r.request_id, r.feature): r.status for r in RQ.feature_values(records, features).collect()}
    assert statuses[(1, "b")] == "ok" and statuses[(2, "a")] == "invalid" and statuses[(3, "b")] == "missing"
    unknown = {r.payload_key: r.records for r in RQ.unknown_keys(records, features).collect()}
    assert unknown == {"z": 1}


def test_batch_responses_and_stream(spark, sf01, trained):
    batch = scoring.score_request_batch(spark, sf01)
    rows = batch.collect()
    raw = spark.read.parquet(f"{sf01}/scoring_requests.parquet")
    assert len(rows) == raw.select("request_id", "record_no").distinct().count()
    for r in rows:
        assert r.valid == (r.error is None)
        assert (r.probability is None) == (not r.valid)
    resp = scoring.score_request_responses(spark, sf01).collect()
    assert sum(r.records_scored for r in resp) == len(rows)
    first = {(r.request_id, r.record_no): (r.valid, r.probability, r.error) for r in score_stream.score_request_stream(spark, sf01).collect()}
    again = score_stream.score_request_stream(spark, sf01).collect()
    assert len(again) == len(first)
    assert first == {(r.request_id, r.record_no): (r.valid, r.probability, r.error) for r in rows}


def test_stream_results_belong_to_one_fitted_model(spark, sf01, trained, tmp_path):
    model = training.load_model(spark, training.baseline_model_path(spark, sf01))
    paths = [str(tmp_path / name / "v1" / "model") for name in "ab"]
    for path in paths:
        model.save(path)
    folders = [score_stream.results_folder(spark, "/base", p) for p in (*paths, paths[0] + "/")]
    assert folders[0] == folders[2] != folders[1]
    retrained = model.copy()
    retrained._resetUid("PipelineModel_retrained")
    retrained.write().overwrite().save(paths[0])
    assert score_stream.results_folder(spark, "/base", paths[0]) != folders[0]


def test_rounds_stop_when_the_heldout_loss_no_longer_falls(spark, sf01, trained):
    folds = {}
    for r in training.tune_boosting_rounds(spark, sf01, patience=2).collect():
        folds.setdefault(r.fold, []).append(r)
    assert len(folds) == 3
    for rounds in folds.values():
        best = [r.round for r in rounds if r.is_best]
        assert [r.round for r in rounds] == list(range(1, len(rounds) + 1))
        assert best == [min(rounds, key=lambda r: (r.heldout_log_loss, r.round)).round] and len(rounds) == min(150, best[0] + 2)


def test_calibration_deciles_cover_heldout_rows(spark, sf01, trained):
    table = training.calibration_by_decile(spark, sf01).collect()
    heldout = training.heldout_predictions(spark, sf01).count()
    assert sum(r.rows for r in table) == heldout
    assert all(r.min_predicted <= r.mean_predicted <= r.max_predicted for r in table)
    assert all(0.0 <= r.observed_rate <= 1.0 for r in table)
