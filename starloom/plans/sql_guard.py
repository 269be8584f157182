"""A guard for other people's SQL: statements may read, and nothing else.

Spark runs commands as soon as a statement is submitted, and a query can start a program
(``TRANSFORM ... USING``) or call any Java method (``reflect``). So the guard has Spark parse
and analyse the statement without running it, and looks at every step of the plan: those of
subqueries, common table expressions and views too. Words in texts, names and comments
don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.errors import ParseException
from pyspark.sql import SparkSession

_CATALYST = "org.apache.spark.sql.catalyst"
#: Steps that change data or the session, and programs that a query starts.
REFUSED_STEPS = tuple(f"{_CATALYST}.plans.logical.{name}" for name in (
    "Command", "ParsedStatement", "ScriptTransformation"))
REFUSED_CALL = f"{_CATALYST}.expressions.CallMethodViaReflection"
#: Runs the statement that it holds while it is analysed, so it is refused before that.
RUNS_EARLY = f"{_CATALYST}.analysis.UnresolvedExecuteImmediate"


def _items(seq: JavaObject) -> Iterator[JavaObject]:
    return (seq.apply(i) for i in range(seq.size()))


def _plan_steps(plan: JavaObject) -> Iterator[JavaObject]:
    """A plan's steps with those of its subqueries and common table expressions."""
    waiting = [plan]
    while waiting:
        step = waiting.pop()
        yield step
        for more in (step.children(), step.innerChildren(), step.subqueries()):
            waiting.extend(_items(more))


def _calls(step: JavaObject) -> Iterator[JavaObject]:
    """All expressions of a step."""
    waiting = list(_items(step.expressions()))
    while waiting:
        expression = waiting.pop()
        yield expression
        waiting.extend(_items(expression.children()))


def ensure_read_only(spark: SparkSession, sql: str) -> None:
    """Raise ``ValueError`` unless the text is a single statement that only reads.

    Nothing is run. A query that reads but is wrong, as one that names an unknown column, passes
    here and fails with Spark's own message when it is run.
    """
    gateway, state = spark.sparkContext._gateway, spark._jsparkSession.sessionState()
    try:
        parsed = state.sqlParser().parsePlan(sql)
    except ParseException as error:
        raise ValueError(f"not a single SQL statement: {error}") from error

    def refuse(step: JavaObject, kinds: tuple[str, ...]) -> None:
        if any(is_instance_of(gateway, step, kind) for kind in kinds):
            raise ValueError(f"only read-only queries are allowed, not {step.nodeName()}")

    for step in _plan_steps(parsed):
        refuse(step, (*REFUSED_STEPS, RUNS_EARLY))
    for step in _plan_steps(state.analyzer().execute(parsed)):
        refuse(step, REFUSED_STEPS)
        for call in _calls(step):
            refuse(call, (REFUSED_CALL,))
