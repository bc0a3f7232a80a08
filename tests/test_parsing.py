"""Parsers of diagnosis lines, CSV connection lines and LIBSVM lines on small built rows, odd ones included."""

from __future__ import annotations

import pytest

from keelson.operators.indexing import fit_indexes
from keelson.plans.diagnosis import parse_lines
from keelson.sources.connection_lines import load_lines, scan_lines
from keelson.sources.libsvm import parse_libsvm

TAB = "\t"


def diag(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    return {r.line_id: r for r in parse_lines(df).collect()}


def test_diagnosis_lines(spark):
    out = diag(
        spark,
        [
            TAB.join(["35,5", "no", "yes", "no", "no", "no", "no", "no"]),
            TAB.join(["40,0", "yes", "yes", "yes", "yes", "no", "yes", "yes"]),
            TAB.join(["37.2", "no", "no", "yes", "yes", "yes", "yes", "no", "extra"]),
            TAB.join(["37,0", "no", "no", "no", "no", "no", "maybe", "no"]),
            TAB.join(["37,0", "Yes", "no", "no", "no", "no", "no", "no"]),
            TAB.join(["37,0", "no", "no"]),
            TAB.join(["37,0", "no", "no", "no", "no", "no", "no", "no\r"]),
            "﻿" + TAB.join(["37,0", "no", "no", "no", "no", "no", "no", "no"]),
            TAB.join(["37,05", "no", "no", "no", "no", "no", "no", "yes"]),
            "",
        ],
    )
    assert (out[0].status, out[0].label, out[0].temperature, out[0].lumbar_pain) == ("ok", 0.0, 35.5, 1.0)
    assert (out[1].status, out[1].label, out[1].burning) == ("ok", 1.0, 0.0)
    assert (out[2].status, out[2].temperature, out[2].urine_pushing) == ("ok", 37.2, 1.0)
    assert out[3].status == "field_6" and out[3].label is None
    assert out[4].status == "field_1"
    assert out[5].status == "short"
    assert out[6].status == "field_7"
    assert out[7].status == "field_0"
    assert (out[8].status, out[8].temperature) == ("ok", 37.05)
    assert out[9].status == "short"


def test_index_ties_go_to_the_smaller_string(spark):
    df = spark.createDataFrame([(v,) for v in ["udp", "tcp", "icmp", "icmp", "udp", "tcp", "icmp", "TCP", None]], "c string")
    got = {r.value: r["index"] for r in fit_indexes(df, ["c"]).collect()}
    assert got == {"icmp": 0.0, "tcp": 1.0, "udp": 2.0, "TCP": 3.0}


def csv_line(**overrides):
    fields = ["0", "tcp", "http", "SF"] + ["1"] * 20 + ["0.50"] * 7 + ["10", "20"] + ["0.25"] * 8 + ["normal."]
    fields = fields[:24] + ["0.50"] * 7 + ["10", "20"] + ["0.25"] * 8 + ["normal."]
    for k, v in overrides.items():
        fields[int(k[1:])] = v
    return ",".join(fields)


def test_csv_lines(spark):
    good = csv_line()
    rows = [
        ("a", 1, good + "\r"),
        ("a", 2, "   "),
        ("a", 3, ",".join(f"c{i}" for i in range(42))),
        ("a", 4, ",".join(good.split(",")[:30])),
        ("a", 5, good + ",extra"),
        ("a", 6, csv_line(c5="?")),
        ("a", 7, csv_line(c24="1e309")),
        ("a", 8, csv_line(c2='"http"')),
        ("a", 9, csv_line(c4="")),
        ("a", 10, csv_line(c33="NaN")),
        ("a", 11, csv_line(c24="9" * 400 + ".0")),
    ]
    df = spark.createDataFrame(rows, "drop_file string, line_no int, line string")
    typed, rejected = load_lines(df)
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert reasons == {2: "blank", 3: "header", 4: "short", 5: "long", 6: "bad_number", 7: "bad_number", 9: "bad_number", 10: "bad_number", 11: "bad_number"}
    loaded = {r.line_no: r for r in typed.collect()}
    assert set(loaded) == {1, 8}
    assert loaded[8].c2 == "http" and loaded[1].c41 == "normal." and loaded[1].c24 == 0.5
    scanned = {r.line_no: r for r in scan_lines(df).collect()}
    assert set(scanned) == {1, 4, 5, 6, 7, 8, 9, 10, 11}
    assert scanned[4].c41 is None and scanned[5].c41 == "normal."
    assert scanned[6].c5 is None and scanned[7].c24 is None and scanned[9].c4 is None and scanned[11].c24 is None


def test_libsvm_lines(spark):
    rows = [
        (1, "1 1:0.5 3:2"),
        (2, "-1 2:1 4:0.25   "),
        (3, "# comment"),
        (4, ""),
        (5, "+1 5:1 3:1"),
        (6, "-1 2:1 3200:1 0:1"),
        (7, "1 3201:1"),
    ]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = {r.line_id: r for r in parse_libsvm(df).collect()}
    assert set(got) == {1, 2, 5, 6, 7}
    assert (got[1].status, got[1].label, got[1].indices, got[1].values) == ("ok", 1.0, [0, 2], [0.5, 2.0])
    assert (got[2].label, got[2].indices) == (-1.0, [1, 3])
    assert got[5].status == "bad_order" and got[5].label is None
    assert got[6].status == "bad_index" and got[7].status == "bad_index"


@pytest.mark.parametrize("text,expected", [("35,5", 35.5), ("37.2", 37.2), ("37,05", 37.05), (" 37,0", None), ("37,0,1", None), ("", None)])
def test_decimal_comma(spark, text, expected):
    line = text + TAB + TAB.join(["no"] * 7)
    assert diag(spark, [line])[0].temperature == expected
