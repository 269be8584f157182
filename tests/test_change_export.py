"""The exported rows turn the old version of a table into the new one."""

from starloom.plans.change_export import changed_rows, merge_changed_rows

SCHEMA = "order_key string, order_line_number short, city string, price decimal(7,2)"


def test_changed_rows_bring_a_copy_up_to_date(spark):
    old = spark.createDataFrame([("A", 1, "Bonn", None), ("A", 2, None, None), ("B", 1, "Rome", None),
                                 ("C", 1, "Oslo", None), ("D", 1, None, None)], SCHEMA)
    new = spark.createDataFrame([("A", 1, "Bonn", None), ("A", 2, None, None), ("B", 1, "rome ", None),
                                 ("D", 1, "", None), ("E", 1, None, None)], SCHEMA)
    keys = ("order_key", "order_line_number")
    changes = changed_rows(old, new, keys)
    assert {(r.order_key, r.order_line_number, r.city, r.change) for r in changes.collect()} == {
        ("B", 1, "rome ", "changed"), ("C", 1, None, "removed"), ("D", 1, "", "changed"), ("E", 1, None, "added")}
    assert sorted(merge_changed_rows(old, changes, keys).collect(), key=str) == sorted(new.collect(), key=str)
    assert changed_rows(new, new, keys).count() == 0
    assert changed_rows(old.limit(0), new, keys).where("change = 'added'").count() == 5
