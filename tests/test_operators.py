import datetime as dt
import random

from pyspark.sql import functions as F

from starloom.operators import (
    allocate_proportionally, default_member_lookup, dense_key, effective_dated_join,
    effective_value, normalized_lookup, surrogate_key, top1_join,
)
from starloom.operators.dedupe import drop_repeats
from starloom.operators.joins import spread_lookup
from starloom.operators.keys import line_number


def test_top1_join_lowest_type_then_lowest_id_and_nulls(spark):
    people = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 40)], "cid long, pid long")
    # Person 10 has two types, person 20 a tie within one type, person 40 none.
    addr = spark.createDataFrame(
        [(10, 2, 100, "Home"), (10, 1, 101, "Bill"), (20, 2, 205, "B"), (20, 2, 201, "A")],
        "be long, atype long, aid long, city string")
    out = top1_join(people, addr, "pid", "be", ["atype", "aid"], ["city"])
    got = {r.cid: r.city for r in out.collect()}
    assert got == {1: "Bill", 2: "A", 3: None, 4: None}
    assert out.count() == people.count()


def test_effective_value_bounds_overlap_gap_and_open_end(spark):
    t = dt.datetime
    hist = spark.createDataFrame([
        (1, t(2020, 1, 1), t(2020, 12, 31), 10.0),
        (1, t(2020, 11, 1), t(2021, 6, 30), 20.0),   # overlaps the first
        (1, t(2022, 1, 1), None, 30.0),               # open end after a gap
        (2, t(2020, 1, 1), t(2020, 1, 31), 5.0),
        (2, t(2020, 1, 1), t(2020, 1, 31), 7.0),      # same start: higher value wins
    ], "pid long, s timestamp_ntz, e timestamp_ntz, v double")
    probes = spark.createDataFrame([
        (1, t(2020, 12, 31)), (1, t(2021, 9, 1)), (1, t(2030, 1, 1)), (1, t(2020, 6, 1)),
        (2, t(2020, 1, 31)), (3, t(2020, 1, 1)), (1, t(2020, 12, 31)),
    ], "pid long, at timestamp_ntz")
    got = {(r.pid, r.at): r.cost for r in
           effective_value(probes, hist, "pid", "at", "s", "e", "v", "cost").collect()}
    assert got[(1, t(2020, 12, 31))] == 20.0   # end instant included, latest start wins
    assert got[(1, t(2021, 9, 1))] is None      # in the gap
    assert got[(1, t(2030, 1, 1))] == 30.0      # open end
    assert got[(1, t(2020, 6, 1))] == 10.0
    assert got[(2, t(2020, 1, 31))] == 7.0
    assert got[(3, t(2020, 1, 1))] is None


def _brute_effective(hist, key, at):
    valid = [(s, v) for k, s, e, v in hist
             if k == key and at is not None and s is not None and s <= at
             and (e is None or at <= e)]
    if not valid:
        return None
    best_start = max(s for s, _ in valid)
    values = [v for s, v in valid if s == best_start]
    non_null = [v for v in values if v is not None]
    return max(non_null) if non_null else None


def test_effective_dated_join_matches_brute_force(spark):
    t = dt.datetime
    rng = random.Random(7)
    days = [t(2020, 1, 1) + dt.timedelta(days=d) for d in range(0, 40, 3)]
    hist = []
    for _ in range(60):
        s = rng.choice(days + [None])
        e = rng.choice(days + [None])
        hist.append((rng.randint(1, 4), s, e, rng.choice([None, 1.0, 2.0, 3.0, 4.0])))
    micro = dt.timedelta(microseconds=1)
    instants = days + [d + micro for d in days] + [d - micro for d in days] + [None]
    rows = [(i, rng.randint(0, 5), rng.choice(instants)) for i in range(400)]
    hist_df = spark.createDataFrame(hist, "pid long, s timestamp_ntz, e timestamp_ntz, v double")
    rows_df = spark.createDataFrame(rows, "rid long, pid long, at timestamp_ntz")
    out = effective_dated_join(rows_df, hist_df, "pid", "at", "s", "e", "v", "cost").collect()
    assert sorted(r.rid for r in out) == [r[0] for r in rows]
    got = {r.rid: r.cost for r in out}
    for rid, pid, at in rows:
        assert got[rid] == _brute_effective(hist, pid, at), (rid, pid, at)


def test_normalized_lookup(spark):
    dim = spark.createDataFrame(
        [(1, "Seattle", "US"), (2, "Seattle", "US"), (3, "Paris", "FR"), (4, "", "US")],
        "gk long, city_name string, country_code string")
    rows = spark.createDataFrame(
        [(1, " SEATTLE\t", "us"), (2, "paris", "FR"), (3, "  ", "US"), (4, None, "US"),
         (5, "Lyon", "FR"), (6, "Paris", None)], "id long, city string, cc string")
    out = normalized_lookup(rows, dim, ["city", "cc"], ["city_name", "country_code"], "gk", "key")
    assert {r.id: r.key for r in out.collect()} == {1: 2, 2: 3, 3: None, 4: None, 5: None,
                                                     6: None}


def test_default_member_lookup(spark):
    dim = spark.createDataFrame([(0, "None"), (1, "Vista"), (2, "Lumen"), (3, "Lumen")],
                                "k long, name string")
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "Vista"), (4, "Nope"), (5, "Lumen"),
                                  (6, " Lumen")], "id long, card string")
    out = default_member_lookup(rows, dim, "card", "name", "k", "pk")
    assert {r.id: r.pk for r in out.collect()} == {1: 0, 2: 0, 3: 1, 4: None, 5: 3, 6: None}


def test_allocate_proportionally(spark):
    df = spark.createDataFrame([(10.0, 1.0, 3.0), (10.0, 0.0, 0.0), (50.0, 1822.4946, 2022.4946),
                                (50.0, 200.0, 2022.4946), (7.0, -1.0, -2.0)],
                               "amount double, w double, total double")
    got = [float(r[0]) for r in df.select(
        allocate_proportionally(F.col("amount"), F.col("w"), F.col("total"))).collect()]
    assert got == [3.33, 10.0, 45.06, 4.94, 7.0]


def test_surrogate_key_distributed_equals_single_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["AV", "BL", None, "CS"]), f"c{rng.randint(0, 50)}", i)
            for i in range(400)]
    df = spark.createDataFrame(rows, "code string, city string, sid long").repartition(7)
    order = ["code", "city", "sid"]
    plain = {r.sid: r.k for r in surrogate_key(df, order, "k").collect()}
    spread = {r.sid: r.k for r in surrogate_key(df, order, "k", distributed=True,
                                                  partitions=5).collect()}
    assert plain == spread
    assert sorted(plain.values()) == list(range(1, 401))


def test_dense_key(spark):
    df = spark.createDataFrame([("B", 1), ("A", 2), ("B", 3), (None, 4)], "c string, i long")
    got = {r.i: r.k for r in dense_key(df, "c", "k").collect()}
    assert got == {4: 1, 2: 2, 1: 3, 3: 3}


def test_spread_lookup_deals_a_common_key_to_many_tasks(spark):
    from pyspark.sql import functions as F

    from starloom.operators.joins import spread_lookup

    rows = spark.range(4000).select(F.col("id"), F.lit(7).alias("product"))
    prices = spark.createDataFrame([(7, 1.5), (8, 2.5)], "key long, price double")
    joined = spread_lookup(rows, prices.hint("shuffle_hash"), "product", "key", "id")
    assert joined.where("price = 1.5").count() == 4000
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert joined.select(F.spark_partition_id().alias("task")).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_drop_repeats_keeps_one_row_and_serves_later_windows(spark):
    rows = [(1, 1, "a", None), (1, 1, "a", None), (1, 1, "b", None), (1, 2, "a", 5), (2, 1, "a", None),
            (1, 2, "a", 5), (1, 2, "a", 5), (2, None, None, None), (2, None, None, None)]
    df = spark.createDataFrame(rows, "g int, k int, s string, n int")
    once = drop_repeats(df, ["g"], ["k"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(set(rows), key=repr)
    plan = line_number(once, ["g"], ["k"], "n_in_group")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1 and "Aggregate" not in plan
    assert "struct(" not in plan  # no second copy of each row is shuffled and sorted


def test_drop_repeats_keeps_one_row_of_nulls(spark):
    df = spark.createDataFrame([(None, None, None)] * 3, "g int, k int, s string")
    assert drop_repeats(df, ["g"], ["k"]).collect() == [(None, None, None)]


def test_spread_lookup_hashes_short_keys_as_one_number(spark):
    rows = spark.range(100).selectExpr("cast(id % 3 as short) as k", "id")
    names = spark.createDataFrame([(0, "a"), (1, "b")], "code short, name string")
    out = spread_lookup(rows, names, "k", "code", "id")
    assert {(r.k, r.name) for r in out.collect()} == {(0, "a"), (1, "b"), (2, None)} and out.count() == 100
    assert "shiftleft" in out._jdf.queryExecution().executedPlan().toString()
