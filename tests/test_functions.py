import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import (
    UNICODE_WHITESPACE, clean_text, date_key, day_name, is_weekend, iso_weekday,
    month_name, padded_year_end, padded_year_start, round_money, round_whole,
)


def test_round_money_matches_python_on_binary_ties(spark):
    values = [2.675, 2.665, 0.125, 0.375, 1234.565, -2.675, 99999.995, 0.005, 1e10 + 0.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_money("x")).collect()]
    assert [float(g) for g in got] == [round(v, 2) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e7, max_value=1e7, allow_nan=False), min_size=1,
                max_size=50))
def test_round_money_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [float(r[0]) for r in df.select(round_money("x")).collect()]
    assert got == [round(v, 2) for v in values]


def test_discount_percent_rounds_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.025,), (0.035,), (0.125,), (0.1,)], "d double")
    got = [r[0] for r in df.select(round_whole(F.col("d") * 100.0)).collect()]
    assert got == [round(0.025 * 100), round(0.035 * 100), round(0.125 * 100), 10]
    assert got == [2, 4, 12, 10]


ws = st.sampled_from(list(UNICODE_WHITESPACE))
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.lists(ws, max_size=3), text, st.lists(ws, max_size=3)),
                min_size=1, max_size=20))
def test_clean_text_equals_python_strip(spark, parts):
    values = ["".join(a) + b + "".join(c) for a, b, c in parts]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == [v.strip() for v in values]


def test_clean_text_null_and_controls(spark):
    df = spark.createDataFrame([(None,), ("\t Road \n",), ("　a b ",)], "s string")
    assert [r[0] for r in df.select(clean_text("s")).collect()] == ["", "Road", "a b"]


def test_date_key_from_timestamp_string_and_null(spark):
    df = spark.createDataFrame([("2022-05-15 13:45:00",), (None,)], "s string")
    from pyspark.sql import types as T
    got = [r[0] for r in df.select(date_key("s", T.StringType())).collect()]
    assert got == [20220515, None]


def test_calendar_parts(spark):
    days = [dt.date(2021, 1, 1), dt.date(2024, 12, 30), dt.date(2022, 5, 15)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(F.weekofyear("d"), iso_weekday("d"), is_weekend("d"), month_name("d"),
                     day_name("d")).collect()
    assert [tuple(r) for r in rows] == [
        (53, 5, False, "January", "Friday"),
        (1, 1, False, "December", "Monday"),
        (19, 7, True, "May", "Sunday"),
    ]


def test_padded_year_range(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    r = df.select(padded_year_start("d"), padded_year_end("d")).first()
    assert (r[0], r[1]) == (dt.date(2023, 1, 1), dt.date(2025, 12, 31))
