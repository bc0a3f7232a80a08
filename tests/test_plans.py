"""Physical plans: pruned scans, no Python in SQL-only jobs, no unbounded cross products."""

from __future__ import annotations

import re

import pytest

from keelson.operators import metrics
from keelson.plans import connection_lines, connection_models, connection_scoring, connection_tables, diagnosis

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")
SQL_ONLY = {
    "prepare_connections": connection_tables.prepare_connections,
    "validate_connection_records": connection_tables.validate_connection_records,
    "feature_summary": connection_tables.feature_summary_job,
    "class_distribution": connection_tables.class_distribution,
    "conflicting_duplicates": connection_tables.conflicting_duplicates,
    "csv_scan": connection_lines.csv_scan,
    "quarantine_connection_lines": connection_lines.quarantine_connection_lines,
    "prepare_diagnosis": diagnosis.prepare_diagnosis,
    "unseen_category_report": connection_scoring.unseen_category_report,
}


def formatted(df) -> str:
    qe = df._jdf.queryExecution()
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return qe.explainString(mode)


@pytest.mark.parametrize("name", sorted(SQL_ONLY))
def test_sql_only_jobs_have_no_python_nodes(spark, small, name):
    plan = formatted(SQL_ONLY[name](spark, small))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_scans_read_only_needed_columns(spark, small):
    plan = formatted(connection_tables.binary_label_job(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<conn_id:bigint,c41:string>"]


@pytest.mark.parametrize("per_range", [10**9, 50])
def test_threshold_table_has_no_cross_product(spark, small, monkeypatch, per_range):
    monkeypatch.setattr(metrics, "SCORES_PER_RANGE", per_range)
    plan = formatted(connection_models.roc_curve(spark, small))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Window" in plan


def test_scoring_is_map_only(spark, small):
    plan = formatted(connection_models.predict_labeled(spark, small))
    assert "Exchange" not in plan
