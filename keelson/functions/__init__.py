"""Column expressions shared by the jobs. All are built-in Spark SQL functions, so they stay in generated code."""

from keelson.functions.columns import (
    binary_label,
    hash_uniform,
    salted_uniform,
    strict_double,
    strict_integer,
    unquote,
    yes_no,
)
