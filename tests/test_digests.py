"""Tables with equal rows have equal digests, in whatever order and parts they come."""

import random

from starloom.operators.digests import difference_counts, table_digest

SCHEMA = "a long, b string, c decimal(9,2)"


def digest(df):
    return tuple(table_digest(df).first())


def test_digest_ignores_order_and_parts_and_counts_repeats(spark):
    rows = [(i % 40, None if i % 7 == 0 else f"v{i % 9}", None) for i in range(200)]
    table = spark.createDataFrame(rows, SCHEMA)
    mixed = spark.createDataFrame(random.Random(1).sample(rows, 200), SCHEMA).repartition(7)
    assert digest(table) == digest(mixed) == digest(mixed.select("c", "a", "b"))
    assert digest(table) != digest(table.unionByName(table.limit(1)))
    assert digest(table.limit(0)) == (0, 0, 0)


def test_digest_tells_nulls_apart_by_column(spark):
    schema = "a long, b long"
    one, other = (spark.createDataFrame([row], schema) for row in ((None, 5), (5, None)))
    assert digest(one) != digest(other)


def test_differences_equal_a_comparison_as_multisets(spark):
    rows = [(1, "x", None), (1, "x", None), (2, None, None), (3, "y", None)]
    other = [(3, "y", None), (1, "x", None), (2, "", None), (2, None, None), (4, "z", None)]
    first, second = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(other, SCHEMA)
    got = difference_counts({"t": first, "same": first, "none": first.limit(0)},
                            {"t": second, "same": first.repartition(3), "none": first.limit(0)}).collect()
    expected = ("t", 4, 5, first.exceptAll(second).count(), second.exceptAll(first).count())
    assert [tuple(r) for r in got] == [expected, ("same", 4, 4, 0, 0), ("none", 0, 0, 0, 0)]
    plan = table_digest(first)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange SinglePartition") == 1 and "hashpartitioning" not in plan  # one row per task moves
