"""Command line: run one job over a folder of raw tables.

    python -m scoreflow.cli JOB RAW_DIR [--show N] [--out PATH] [--master URL]

Shows the first rows of the job's result, or writes the whole result as
Parquet to ``--out``. Stored tables, models and reports go below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from scoreflow.plans import delivery, explain, features, history, monitoring, quality, samples, scoring, training
from scoreflow.session import build_session
from scoreflow.streaming import score_stream

JOBS = {
    "build_feature_tables": features.build_feature_tables,
    "test_feature_table": features.test_feature_table,
    "merge_feature_blocks": features.merge_feature_blocks,
    "bureau_features": features.bureau_features,
    "bureau_balance_by_loan": features.bureau_balance_by_loan,
    "bureau_balance_features": features.bureau_balance_features,
    "previous_application_features": features.previous_application_features,
    "pos_cash_features": features.pos_cash_features,
    "installments_features": features.installments_features,
    "credit_card_features": features.credit_card_features,
    "applicant_debt_ratio": features.applicant_debt_ratio,
    "bureau_balance_status_flags": features.bureau_balance_status_flags,
    "installment_payment_terms": features.installment_payment_terms,
    "ingest_raw_tables": quality.ingest_raw_tables,
    "data_quality_report": quality.data_quality_report,
    "table_overview": quality.table_overview,
    "target_distribution": quality.target_distribution,
    "column_missingness": quality.column_missingness,
    "column_dtypes": quality.column_dtypes,
    "top_missing_columns": quality.top_missing_columns,
    "missingness_train_vs_test": quality.missingness_train_vs_test,
    "target_rate_by_category": quality.target_rate_by_category,
    "category_index_map": quality.category_index_map,
    "single_feature_auc": quality.single_feature_auc,
    "duplicate_row_report": quality.duplicate_row_report,
    "referential_integrity_report": quality.referential_integrity_report,
    "history_coverage": quality.history_coverage,
    "feature_table_missingness": quality.feature_table_missingness,
    "feature_type_catalog": quality.feature_type_catalog,
    "feature_block_coverage": quality.feature_block_coverage,
    "stratified_sample": samples.stratified_sample,
    "stratified_kfold": samples.stratified_kfold,
    "stratified_holdout": samples.stratified_holdout,
    "training_medians": samples.training_medians,
    "approx_training_medians": samples.approx_training_medians,
    "train_baseline": training.train_baseline,
    "cross_validate_folds": training.cross_validate_folds,
    "model_input_schema": training.model_input_schema,
    "compare_models": training.compare_models,
    "calibration_by_decile": training.calibration_by_decile,
    "feature_drift_train_vs_test": quality.feature_drift_train_vs_test,
    "score_test_applications": scoring.score_test_applications,
    "request_feature_values": scoring.request_feature_values,
    "request_unknown_keys": scoring.request_unknown_keys,
    "score_request_batch": scoring.score_request_batch,
    "score_request_responses": scoring.score_request_responses,
    "score_request_stream": score_stream.score_request_stream,
    "select_explainer_model": explain.select_explainer_model,
    "best_compared_explainer": explain.best_compared_explainer,
    "fit_explainer_model": explain.fit_explainer_model,
    "row_feature_attributions": explain.row_feature_attributions,
    "feature_attribution_ranking": explain.feature_attribution_ranking,
    "explainability_report": explain.explainability_report,
    "bureau_status_transitions": history.bureau_status_transitions,
    "history_at_previous_decision": history.history_at_previous_decision,
    "import_csv_files": delivery.import_csv_files,
    "redundant_feature_pairs": training.redundant_feature_pairs,
    "score_distribution": monitoring.score_distribution,
    "scoring_traffic_by_hour": monitoring.scoring_traffic_by_hour,
    "test_score_reasons": monitoring.test_score_reasons,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one scoreflow job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("raw_dir", help="folder holding <table>.parquet for every raw table")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the whole result as Parquet here instead")
    parser.add_argument("--master", help="Spark master URL (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.raw_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
