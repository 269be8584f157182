"""CSV, JSON staging and ad-hoc SQL keep every value (rows made up for the test)."""

import csv
import datetime as dt
import glob
import io
import os
from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import functions as F

from starloom.plans.serving import register_views, sql_to_json
from starloom.sources.csv_export import export_csv, read_csv_export
from starloom.sources.staging import stage_json

ROWS = [(1, 'say "hi"', "a,b", True, D("1.50")),
        (2, None, "", False, D("0.00")),
        (3, "  padded ", "line\nbreak", None, None)]
SCHEMA = "k int, a string, b string, flag boolean, amount decimal(7,2)"


def python_csv(rows, header):
    buf = io.StringIO()
    w = csv.writer(buf)
    w.writerow(header)
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    return buf.getvalue()


def test_csv_export_matches_python_csv_bytes(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = f"{scratch}/t.csv"
    export_csv(df.limit(1), path, ["k"], single_file=True)
    export_csv(df, path, ["k"], single_file=True)  # replaces the first export
    assert [f for f in os.listdir(scratch) if not f.startswith(".")] == ["t.csv"]
    with open(path, newline="", encoding="utf-8") as f:
        written = f.read()
    assert written == python_csv(ROWS, df.columns)
    back = read_csv_export(spark, path, df.schema).orderBy("k").collect()
    assert [tuple(r) for r in back] == [
        (1, 'say "hi"', "a,b", True, D("1.50")), (2, None, None, False, D("0.00")),
        (3, "  padded ", "line\nbreak", None, None)]


def test_csv_export_in_parts_concatenates_to_one_file(spark, scratch):
    rows = [(k, f"v{k}" if k % 7 else None, "x,y" if k % 5 == 0 else "plain", k % 2 == 0,
             D(k) / 4) for k in range(200, 0, -1)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = f"{scratch}/parts.csv"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        export_csv(df, path, ["k"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(glob.glob(f"{path}/part-*"))
    assert len(files) > 1
    text = ""
    for name in files:
        with open(name, newline="", encoding="utf-8") as f:
            text += f.read()
    expected = sorted(((k, a, b, flag, amount.quantize(D("0.01")))
                       for k, a, b, flag, amount in rows))
    assert text == python_csv(expected, df.columns)
    back = read_csv_export(spark, path, df.schema).collect()
    assert sorted(map(tuple, back)) == [(k, a, b, flag, amt) for k, a, b, flag, amt in expected]


def test_csv_export_computes_its_rows_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def row(k):
        computed.add(1)
        return (k,)
    df = spark.createDataFrame(spark.sparkContext.range(100, numSlices=4).map(row), "k long")
    export_csv(df, f"{scratch}/once.csv", ["k"])
    assert computed.value == 100 and os.listdir(scratch) == ["once.csv"]


def test_json_staging_round_trip(spark, scratch):
    rows = [("x", dt.datetime(2022, 1, 2, 3, 4, 5, 123456), D("1.2300"), None),
            ("", None, None, 7), ("x", dt.datetime(2022, 1, 2, 3, 4, 5, 123456), D("1.2300"), None)]
    df = spark.createDataFrame(rows, "s string, t timestamp_ntz, d decimal(19,4), n long")
    back = stage_json(df, f"{scratch}/stage", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    back2 = stage_json(df, f"{scratch}/stage", df.schema)
    assert back2.count() == 3


def test_sql_to_json_keeps_nulls_scales_and_times(spark):
    register_views({"tiny": spark.createDataFrame(
        [(1, None, D("2.50"), dt.datetime(2022, 1, 1))],
        "id int, name string, amount decimal(5,2), at timestamp_ntz")})
    out = [r.json for r in sql_to_json(spark, "SELECT * FROM tiny ORDER BY id").collect()]
    assert out == ['{"id":1,"name":null,"amount":2.50,"at":"2022-01-01T00:00:00.000000"}']


def test_json_keeps_columns_of_one_name(spark):
    assert sql_to_json(spark, "SELECT 1 AS a, 2 AS a").first().json == '{"a":1,"a":2}'


def test_json_staging_is_smaller_than_its_text(spark, scratch):
    df = spark.range(20000).select("id", F.lit("card").alias("a_long_column_name"))
    back = stage_json(df, f"{scratch}/stage", df.schema)
    assert back.exceptAll(df).count() == 0 and back.count() == 20000
    text = df.select(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0]
    files = [p for p in Path(f"{scratch}/stage").iterdir() if p.name.startswith("part-")]
    assert sum(p.stat().st_size for p in files) < text / 2
