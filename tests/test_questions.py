"""SQL questions over the typed observations."""

from __future__ import annotations

import pytest
from pyspark.errors import ParseException

from sensor_analytics.plans import questions as Q


def test_values_are_never_read_as_sql(spark, small_dir):
    question = "SELECT count(*) AS n FROM observations WHERE file_name = :name ORDER BY n"
    assert Q.observations_by_sql(spark, small_dir, question, {"name": "0 OR 1=1"}).first().n == 0
    both = "WITH r AS (SELECT * FROM regions) SELECT r.conf_name, count(*) AS n FROM r GROUP BY r.conf_name -- all"
    assert Q.observations_by_sql(spark, small_dir, both).count() > 3


@pytest.mark.parametrize("statement", [
    "DROP TABLE regions", "INSERT INTO regions SELECT * FROM regions", "CREATE TABLE t AS SELECT 1",
    "WITH x AS (SELECT 1) INSERT INTO regions SELECT * FROM x", "SELECT 1; DROP VIEW regions", "SET a = 1"])
def test_statements_that_change_something_are_refused(spark, small_dir, statement):
    with pytest.raises(ParseException):
        Q.observations_by_sql(spark, small_dir, statement)


def test_names_of_the_caller_stay_as_they_are(spark, small_dir):
    spark.range(3).createOrReplaceTempView("regions")
    Q.observations_by_sql(spark, small_dir)
    assert spark.table("regions").count() == 3
    spark.catalog.dropTempView("regions")
