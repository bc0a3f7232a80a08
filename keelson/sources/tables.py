"""Declared schemas of the raw input tables and a typed reader for them.

Tables are read with their declared schema rather than inferred, so a scan
never needs an extra pass and a changed upstream type fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Positions of the 42-field connection layout, grouped by type.
CATEGORY_FIELDS = ["c1", "c2", "c3"]
INT_FIELDS = ["c0"] + [f"c{i}" for i in range(6, 24)] + ["c31", "c32"]
BIGINT_FIELDS = ["c4", "c5"]
RATE_FIELDS = [f"c{i}" for i in range(24, 31)] + [f"c{i}" for i in range(33, 41)]
NUMERIC_FIELDS = [f"c{i}" for i in range(4, 41)]
CLASS_FIELD = "c41"


def _connection_fields(with_class: bool) -> list[T.StructField]:
    fields = [T.StructField("c0", T.IntegerType())]
    fields += [T.StructField(c, T.StringType()) for c in CATEGORY_FIELDS]
    fields += [T.StructField(c, T.LongType()) for c in BIGINT_FIELDS]
    fields += [T.StructField(f"c{i}", T.IntegerType()) for i in range(6, 24)]
    fields += [T.StructField(c, T.IntegerType()) for c in ("c31", "c32")]
    fields += [T.StructField(f"c{i}", T.DoubleType()) for i in range(24, 31)]
    fields += [T.StructField(f"c{i}", T.DoubleType()) for i in range(33, 41)]
    if with_class:
        fields.append(T.StructField(CLASS_FIELD, T.StringType()))
    return fields


CONN_RECORDS = T.StructType(
    [
        T.StructField("conn_id", T.LongType(), False),
        T.StructField("captured_at", T.TimestampType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
    + _connection_fields(True)
)

CONN_UNLABELED = T.StructType(
    [
        T.StructField("score_id", T.LongType(), False),
        T.StructField("captured_at", T.TimestampType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
    ]
    + _connection_fields(False)
)

CONN_LINES = T.StructType(
    [
        T.StructField("drop_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

TYPED_CONNECTION_LINE = T.StructType(
    [T.StructField("drop_file", T.StringType(), False), T.StructField("line_no", T.IntegerType(), False)]
    + _connection_fields(True)
)

DIAGNOSIS_LINES = T.StructType(
    [T.StructField("line_id", T.LongType(), False), T.StructField("line", T.StringType(), False)]
)

SPARSE_LINES = DIAGNOSIS_LINES

PARAM_GRID = T.StructType(
    [
        T.StructField("grid_id", T.LongType(), False),
        T.StructField("learner", T.StringType(), False),
        T.StructField("penalty", T.StringType(), False),
        T.StructField("reg_param", T.DoubleType(), False),
        T.StructField("num_iterations", T.IntegerType(), False),
    ]
)

SCHEMAS = {
    "conn_records": CONN_RECORDS,
    "conn_unlabeled": CONN_UNLABELED,
    "conn_lines": CONN_LINES,
    "diagnosis_lines": DIAGNOSIS_LINES,
    "sparse_lines": SPARSE_LINES,
    "param_grid": PARAM_GRID,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base``, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
