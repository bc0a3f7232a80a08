"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from keelson.plans import connection_lines, connection_models, connection_scoring, connection_tables, diagnosis, sparse
from keelson.plans.sql import available, reference_sql
from tests.compare import assert_same

JOBS = {
    "dedupe_connection_records": connection_tables.dedupe_connection_records,
    "validate_connection_records": connection_tables.validate_connection_records,
    "binary_label": connection_tables.binary_label_job,
    "cast_project": connection_tables.cast_project,
    "string_index": connection_tables.string_index,
    "string_index_multi": connection_tables.string_index_multi,
    "prepare_connections": connection_tables.prepare_connections,
    "assemble_features": connection_tables.assemble_features,
    "train_test_split": connection_tables.train_test_split,
    "three_way_split": connection_tables.three_way_split_job,
    "materialize_count": connection_tables.materialize_count,
    "class_distribution": connection_tables.class_distribution,
    "duplicate_content_report": connection_tables.duplicate_content_report,
    "conflicting_duplicates": connection_tables.conflicting_duplicates,
    "feature_summary": connection_tables.feature_summary_job,
    "standardize_features": connection_tables.standardize_features,
    "unseen_category_report": connection_scoring.unseen_category_report,
    "take_sample": connection_scoring.take_sample,
    "csv_scan": connection_lines.csv_scan,
    "quarantine_connection_lines": connection_lines.quarantine_connection_lines,
    "content_hash_split": connection_lines.content_hash_split,
    "prepare_connections_from_csv": connection_lines.prepare_connections_from_csv,
    "text_scan": diagnosis.text_scan,
    "split_fields": diagnosis.split_fields,
    "decimal_comma": diagnosis.decimal_comma,
    "yes_no_decode": diagnosis.yes_no_decode,
    "prepare_diagnosis": diagnosis.prepare_diagnosis,
    "libsvm_scan": sparse.libsvm_scan,
    "logistic_gd": connection_models.logistic_gd,
    "logistic_l1_gd": connection_models.logistic_l1_gd,
    "svm_gd": connection_models.svm_gd,
    "svm_l1": connection_models.svm_l1,
    "predict_labeled": connection_models.predict_labeled,
    "confusion_matrix": connection_models.confusion_matrix,
    "confusion_matrix_wide": connection_models.confusion_matrix_wide,
    "weighted_precision": connection_models.weighted_precision,
    "weighted_recall": connection_models.weighted_recall,
    "evaluate_model": connection_models.evaluate_model,
    "per_class_metrics": connection_models.per_class_metrics,
    "margin_area_under_roc": connection_models.margin_area_under_roc,
    "roc_curve": connection_models.roc_curve,
    "pr_curve": connection_models.pr_curve,
    "threshold_metrics": connection_models.threshold_metrics,
    "area_under_pr": connection_models.area_under_pr,
    "logistic_sweep": connection_models.logistic_sweep,
    "connection_sweep_report": connection_models.connection_sweep_report,
    "rank_models": connection_models.rank_models,
    "sweep_hard_auc": connection_models.sweep_hard_auc,
    "svm_sweep": connection_models.svm_sweep,
    "select_best_model": connection_models.select_best_model,
    "model_save": connection_scoring.model_save,
    "model_load": connection_scoring.model_load,
    "predict_unlabeled": connection_scoring.predict_unlabeled,
    "spot_check": connection_scoring.spot_check,
    "score_unlabeled_connections": connection_scoring.score_unlabeled_connections,
    "grid_table_sweep": connection_models.grid_table_sweep,
    "validated_sweep": connection_models.validated_sweep,
    "sweep_snapshots": connection_models.sweep_snapshots,
    "model_comparison": connection_models.model_comparison,
    "logistic_gd_scaled": connection_models.logistic_gd_scaled,
    "one_hot_encode": connection_tables.one_hot_encode,
    "diagnosis_gd": diagnosis.diagnosis_gd,
}


def test_every_sql_file_has_a_job():
    assert set(available()) <= set(JOBS)


@pytest.mark.parametrize("name", [n for n in JOBS if n in available()])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    import os

    folder = os.path.join(data_root, scale) if scale != "odd" else os.path.join(data_root, "odd")
    assert_same(JOBS[name](spark, folder), folder, reference_sql(name))
