"""Changes to orders give the same tables in whatever order and batches they come."""


from test_builders import line, one_order
from sources import rows_for

from starloom.plans.order_changes import merge_changes, state_schema
from starloom.schemas import SOURCE_SCHEMAS


def changes(spark, *made):
    """Line changes made up for the test: (change id, operation, line)."""
    rows = [(i, op, *rows_for("order_detail", [row])[0]) for i, op, row in made]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SOURCE_SCHEMAS["order_detail"])
    return spark.createDataFrame(rows, f"change_id long, operation string, {fields}")


def test_batches_in_any_order_give_the_same_lines(spark):
    start = one_order(spark)["order_detail"].selectExpr("*", "cast(null as long) change_id", "cast(null as boolean) deleted")
    old, new = line(70, 8, 22, 4, "1", "0", "4"), line(70, 8, 22, 5, "1", "0", "5")
    feed = [(3, "update", old), (7, "update", new), (7, "update", new), (4, "delete", line(70, 5, 21, 1, "1", "0", "1")),
            (2, "update", line(70, 5, 21, 9, "1", "0", "9")), (5, "insert", line(70, 9, 21, 1, "1", "0", "1")),
            (9, "noted", line(70, 9, 21, 7, "1", "0", "7"))]
    expected = [(8, 5, 7, False), (5, 1, 4, True), (9, 1, 5, False)]
    for batches in ([feed], [feed[:2], feed[2:]], [feed[3:], feed[:4]], [[c] for c in reversed(feed[1:])] + [feed]):
        state = start
        for batch in batches:
            state = merge_changes(state, changes(spark, *batch), "order_detail").checkpoint()
        got = [(r.sales_order_detail_id, r.order_qty, r.change_id, r.deleted) for r in state.collect()]
        assert sorted(got) == sorted(expected)  # the line stored twice is replaced once
    assert state.columns == state_schema("order_detail").names
