"""Querying DataFrames with SQL under names of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over_view(df: DataFrame, name: str, sql: str, args: dict | None = None) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run a
    parameterised statement over it. Values travel as named parameter
    markers (``:day``), never pasted into the SQL text."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql, args=args or {})


def answer(question: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """The result of one SELECT statement over the given tables.

    The statement is first analysed as a subquery, where only a query can
    stand, so statements that change data fail before anything runs. Values of
    named markers (``:speed``) are never read as SQL.
    """
    session = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    session.sql(f"SELECT * FROM ({question}\n)", args=args or {})
    return session.sql(question, args=args or {})
