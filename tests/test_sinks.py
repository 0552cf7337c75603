"""Delimited export keeps values exactly and always writes a header."""

from __future__ import annotations

import os

from feedlens.session import scratch_dir
from feedlens.sinks import read_delimited, write_delimited


def test_round_trip_keeps_awkward_text(spark):
    rows = [(1, "  lead", "trail  ", "a|b", 'say "hi"'), (2, "line\nbreak", "Ünïcödé", None, "")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string, d string")
    target = scratch_dir(spark, "sink-test")
    write_delimited(df, target)
    back = read_delimited(spark, target, df.schema)
    got = sorted(map(tuple, back.collect()))
    assert got[0] == rows[0]
    assert got[1][:4] == rows[1][:4] and got[1][4] in ("", None)


def test_empty_result_writes_header(spark):
    df = spark.createDataFrame([], "userId bigint, total bigint")
    target = scratch_dir(spark, "sink-empty")
    write_delimited(df, target, single_file=True)
    parts = [f for f in os.listdir(target) if f.endswith(".csv")]
    text = "".join(open(os.path.join(target, f)).read() for f in parts)
    assert text.strip() == "userId|total"


def test_nested_columns_must_be_flattened_first(spark):
    import pytest
    df = spark.createDataFrame([(1, ("Rome", "Lazio"))], "id bigint, address struct<city:string,state:string>")
    with pytest.raises(ValueError, match="flatten"):
        write_delimited(df, scratch_dir(spark, "sink-nested"))


def test_empty_text_is_not_null(spark, tmp_path):
    rows = [(1, "", None), (2, None, ""), (3, " ", '""'), (4, "NULL", "|")]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    write_delimited(df, str(tmp_path / "t"))
    assert sorted(map(tuple, read_delimited(spark, str(tmp_path / "t"), df.schema).collect())) == rows
