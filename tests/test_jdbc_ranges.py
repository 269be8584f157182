"""Key ranges for parallel database reads; Spark SQL stands in for the database here."""

from starloom.sources.jdbc import range_conditions, range_starts_query


def rows_by_range(spark, keys, ranges):
    spark.createDataFrame([(k,) for k in keys], "id long").createOrReplaceTempView("keyed")
    starts = [r[0] for r in spark.sql(range_starts_query("keyed", "id", ranges)).collect()]
    conditions = range_conditions("id", starts)
    return [spark.table("keyed").where(c).count() for c in conditions]


def test_ranges_of_gappy_keys_hold_like_numbers_of_rows(spark):
    keys = [*range(1000), *range(10**9, 10**9 + 1000), *range(10**12, 10**12 + 2000, 2), 5 * 10**15]
    counts = rows_by_range(spark, keys, 8)
    assert len(counts) == 8 and sum(counts) == len(keys)
    assert max(counts) - min(counts) <= 1


def test_rows_of_one_key_and_rows_without_a_key_are_read_once(spark):
    keys = [7] * 500 + [None] * 3 + [*range(8, 108)]
    counts = rows_by_range(spark, keys, 6)
    assert sum(counts) == len(keys) and counts[0] >= 503
    assert rows_by_range(spark, [None, None], 4) == [2]
    assert rows_by_range(spark, [5], 4) == [1]
    assert rows_by_range(spark, [], 4) == [0]
