"""Physical-plan checks: pruned scans, no Python on rows, no global windows over rows."""

from __future__ import annotations

import re

import pytest

from scoreflow.plans import features, quality, samples


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ROW_LEVEL_JOBS = [
    features.bureau_features,
    features.bureau_balance_features,
    features.installments_features,
    features.merge_feature_blocks,
    quality.single_feature_auc,
    quality.history_coverage,
    quality.target_rate_by_category,
    quality.referential_integrity_report,
    samples.stratified_sample,
    samples.stratified_kfold,
    samples.stratified_holdout,
]


@pytest.mark.parametrize("job", ROW_LEVEL_JOBS, ids=[j.__name__ for j in ROW_LEVEL_JOBS])
def test_no_python_and_no_global_window(spark, sf01, job):
    plan = _plan(job(spark, sf01, **({"n": 300} if job is samples.stratified_sample else {})))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    # A window with an empty partition list would pull all rows into one task.
    assert not re.search(r"Window \[.*?\], \[\], \[", plan)


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(features.bureau_features(spark, sf01))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "CREDIT_ACTIVE" not in read and "CREDIT_TYPE" not in read
    assert "SK_ID_BUREAU" not in read
    assert "PushedFilters: [IsNotNull(SK_ID_CURR)]" in plan


def test_rollup_shuffles_once(spark, sf01):
    plan = _plan(features.installments_features(spark, sf01))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan or "HashAggregate" in plan
