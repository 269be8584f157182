"""Only statements that read pass the guard, wherever in the statement something else stands."""

import pytest
from pyspark.errors import AnalysisException

from starloom.plans.serving import sql_to_json
from starloom.plans.sql_guard import ensure_read_only


@pytest.fixture(scope="module")
def view(spark):
    spark.range(3).createOrReplaceTempView("guarded")


@pytest.mark.parametrize("sql", [
    "SELECT id FROM guarded", "TABLE guarded", "VALUES (1), (2)", "FROM guarded SELECT max(id)",
    "SELECT 'INSERT INTO t' AS `drop table` -- DROP TABLE t", "SELECT replace('a', 'a', 'b') AS x;",
    "WITH a AS (SELECT '--' AS x) SELECT * FROM a", "FROM guarded |> WHERE id > 1",
    "SELECT id FROM guarded WHERE id IN (SELECT max(id) FROM guarded) UNION ALL SELECT 9",
    "SELECT transform(array(1, 2), x -> x + 1) AS more", "SELECT 1 AS reflect"])
def test_reading_statements_pass(spark, view, sql):
    ensure_read_only(spark, sql)
    assert sql_to_json(spark, sql).count() >= 1


@pytest.mark.parametrize("sql", [
    "INSERT INTO guarded VALUES (1)", "DROP VIEW guarded", "CREATE TABLE x AS SELECT 1", "SET x = 1",
    "SELECT 1; DROP VIEW guarded", "BEGIN DROP VIEW guarded; END", "EXECUTE IMMEDIATE 'DROP VIEW guarded'",
    "WITH a AS (SELECT '--' AS x) INSERT INTO guarded SELECT * FROM a", "FROM guarded INSERT OVERWRITE t SELECT *",
    "INSERT INTO IDENTIFIER('guarded') SELECT 1", "CACHE TABLE guarded", "", "no statement"])
def test_other_statements_are_refused_and_not_run(spark, view, sql):
    with pytest.raises(ValueError):
        sql_to_json(spark, sql)
    assert spark.catalog.tableExists("guarded")


@pytest.mark.parametrize("sql", [
    "SELECT TRANSFORM(id) USING 'cat' AS (a string) FROM guarded",
    "WITH a AS (SELECT TRANSFORM(id) USING 'cat' AS (a string) FROM guarded) SELECT * FROM a",
    "SELECT (SELECT max(a) FROM (SELECT TRANSFORM(id) USING 'cat' AS (a string) FROM guarded)) AS x",
    "SELECT id FROM guarded WHERE EXISTS (SELECT TRANSFORM(id) USING 'cat' AS (a string) FROM guarded)",
    "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
    "SELECT upper(java_method('java.lang.System', 'getProperty', 'user.dir')) AS x",
    "SELECT id FROM guarded ORDER BY try_reflect('java.lang.System', 'getProperty', 'user.dir')"])
def test_programs_and_java_methods_are_refused(spark, view, sql):
    with pytest.raises(ValueError):
        ensure_read_only(spark, sql)


def test_a_wrong_query_fails_with_its_own_message(spark, view):
    with pytest.raises(AnalysisException, match="no_such_column"):
        sql_to_json(spark, "SELECT no_such_column FROM guarded")
