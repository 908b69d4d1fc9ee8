"""Percentiles, traffic, reasons and redundant inputs of a quickly fitted baseline; CSV deliveries."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from scoreflow.functions.percentiles import exact_percentiles
from scoreflow.operators import learners as L
from scoreflow.operators.correlation import correlated_pairs
from scoreflow.plans import delivery, monitoring, scoring, training
from scoreflow.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def model(spark, sf01):
    return training.train_baseline_run(spark, sf01, force_rebuild=True, preset=L.BASELINE.with_rounds(8)) + "/model"


def test_percentiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    values = {"a": rng.normal(size=501).round(1), "b": np.array([2.0]), "c": np.array([1.0, 1.0, 4.0])}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("a", None), ("none", None)]
    wanted = [0, 1, 25, 50, 99, 100]
    found = exact_percentiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", wanted).collect()
    assert {(r.g, r.percentile, r.n) for r in found} == {(g, p, len(v)) for g, v in values.items() for p in wanted}
    assert all(r.v == pytest.approx(np.percentile(values[r.g], r.percentile)) for r in found)


def test_score_distribution_covers_all_scores(spark, sf01, model):
    table = {(r.source, r.percentile): r for r in monitoring.score_distribution(spark, sf01, model).collect()}
    assert len(table) == 22
    records = [r.probability for r in scoring.score_request_batch(spark, sf01, model).collect() if r.probability is not None]
    assert table["requests", 50].scores == len(records)
    assert table["requests", 25].probability == pytest.approx(np.percentile(records, 25))
    assert table["requests", 100].probability == max(records)


def test_traffic_adds_up_to_the_batch(spark, sf01, model):
    hours = monitoring.scoring_traffic_by_hour(spark, sf01, model).collect()
    batch = scoring.score_request_batch(spark, sf01, model).collect()
    assert sum(h.records for h in hours) == len(batch)
    assert sum(h.invalid_records for h in hours) == sum(not r.valid for r in batch)
    assert all(h.hour_start.minute == h.hour_start.second == 0 for h in hours)


def test_hour_begins_with_its_first_second(spark):
    at = dt.datetime(2024, 5, 1, 9, 0, tzinfo=dt.timezone.utc)
    rows = [(1, at, True, 0.2), (1, at + dt.timedelta(minutes=59), False, None), (2, at - dt.timedelta(seconds=1), True, 0.4)]
    found = monitoring.traffic_by_hour(spark.createDataFrame(rows, "request_id bigint, sent_at timestamp, valid boolean, probability double"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(1, 1, 0, 0.4), (1, 2, 1, 0.2)]


def test_reasons_add_up_to_the_score(spark, sf01, model):
    rows = monitoring.test_score_reasons(spark, sf01, model).collect()
    scores = {r.SK_ID_CURR: r.TARGET for r in scoring.score_test_applications(spark, sf01, model_path=model).collect()}
    assert rows and len({r.base_value for r in rows}) == 1
    for r in rows:
        values = [x.attribution for x in r.reasons]
        assert len(values) <= 5 and all(v > 0 for v in values) and values == sorted(values, reverse=True)
        assert r.base_value + sum(values) + r.rest == pytest.approx(math.log(r.probability / (1 - r.probability)), abs=1e-6)
        assert r.probability == pytest.approx(scores[r.SK_ID_CURR])


def test_reasons_ties_go_by_name(spark):
    df = spark.createDataFrame([([0.5, -1.0, 0.5, 2.0, 0.0],), ([0.0, 0.0, 0.0, 0.0, -1.0],)], "contributions array<double>")
    first, second = monitoring.top_reasons(df, ["d", "b", "a", "c", "e"], k=2).collect()
    assert [tuple(x) for x in first.reasons] == [("c", 2.0), ("a", 0.5)] and first.rest == -0.5
    assert second.reasons == [] and second.rest == -1.0


def test_missing_model_fails_every_monitor(spark, sf01, tmp_path):
    for job in (monitoring.score_distribution, monitoring.scoring_traffic_by_hour, monitoring.test_score_reasons):
        with pytest.raises(training.ModelMissingError):
            job(spark, sf01, str(tmp_path / "nothing"))


def test_correlated_pairs_match_pandas(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(1e6, 1, 400)
    table = pd.DataFrame({"x": x, "y": -3 * x + rng.normal(0, 0.3, 400), "z": rng.normal(size=400), "k": 7.1, "few": x})
    table.loc[::3, "y"] = np.nan
    table.loc[20:, "few"] = np.nan
    table["same"] = np.where(table["y"].notna(), 5.3, x)  # constant wherever y has a value
    found = {(r.feature_a, r.feature_b): r for r in correlated_pairs(spark.createDataFrame(table), list(table.columns), 30, 0.1).collect()}
    expected = table.corr(min_periods=30)
    for i, a in enumerate(table.columns):
        for b in table.columns[i + 1 :]:
            constant = table[[a, b]].dropna().nunique().min() < 2
            strong = not constant and abs(expected.loc[a, b]) >= 0.1
            assert ((a, b) in found) == strong, (a, b)
            if strong:
                assert found[a, b].correlation == pytest.approx(expected.loc[a, b], abs=1e-6)
                assert found[a, b].rows_used == len(table[[a, b]].dropna())


def test_csv_delivery_keeps_types_and_text(spark, tmp_path):
    # Made-up loan months: a line break, quotes, a comma and undecodable bytes in the text.
    (tmp_path / "bureau_balance.csv").write_bytes(
        b'SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n1.0,-1,"a ""b"",\r\nc"\n,-2,NA\n3.0,-2, x \n3.0,-2,\xff\n'
    )
    run, files = delivery.store_delivery(spark, str(tmp_path))
    stored = spark.read.parquet(f"{run}/bureau_balance.parquet")
    assert stored.dtypes == [(c, t) for c, t in SCHEMAS["bureau_balance"].columns]
    rows = {(r.SK_ID_BUREAU, r.MONTHS_BALANCE, r.STATUS) for r in stored.collect()}
    assert rows == {(1, -1, 'a "b",\r\nc'), (None, -2, None), (3, -2, " x "), (3, -2, "�")}
    profile = {r.column_name: tuple(r)[2:] for r in delivery.import_csv_files(spark, str(tmp_path)).collect()}
    assert profile["SK_ID_BUREAU"] == ("bigint", 4, 1, 1.0, 3.0, pytest.approx(7 / 3), None)
    assert profile["STATUS"] == ("string", 4, 1, None, None, None, 3)


def test_delivery_without_csv_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        delivery.store_delivery(spark, str(tmp_path))
