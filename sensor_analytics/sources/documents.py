"""Document collections whose fields and types are not known beforehand.

Documents are kept whole as variants, so new fields and fields that change
their type load without loss and without a change to the job. What a collection
holds is found by looking into the documents, one level of nesting at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a dump of JSON lines as a column ``document`` of variants.
    A line that is not JSON stays as a string of its own; blank lines are left
    out."""
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.select(F.coalesce(F.try_parse_json("value"), F.col("value").cast("variant")).alias("document"))


def store_documents(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Write the documents of a dump to the table ``store``, replacing it, and
    return the table."""
    scan_documents(spark, path).write.mode("overwrite").parquet(store)
    return spark.read.parquet(store)


def kind(value: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null'; other
    types by their own names. The array lets the name be found once, not for
    each comparison."""
    name = F.lower(F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0))
    return F.get(F.transform(F.array(name), lambda n: F.when(n.isin("bigint", "double", "float", "decimal"), "number")
                             .when(n == "void", "null").otherwise(n)), F.lit(0))


def _children(values: Column) -> Column:
    """(name, value) of every field of the objects among the values, and of
    every element of the arrays, whose name is '[]'."""
    fields = F.transform(values, lambda v: F.when(kind(v) == "object", F.map_entries(
        F.try_variant_get(v, "$", "map<string,variant>"))))
    elements = F.transform(values, lambda v: F.when(kind(v) == "array", F.transform(
        F.try_variant_get(v, "$", "array<variant>"), lambda e: F.struct(F.lit("[]").alias("key"), e.alias("value")))))
    return F.flatten(F.array_compact(F.concat(fields, elements)))


def discover_fields(documents: DataFrame, column: str = "document") -> DataFrame:
    """Every field path and type of a collection with ``n_docs``, the documents
    that hold this type there: (path, type, n_docs).

    Names on a path are joined by '.', and '[]' stands for any element of an
    array. Names are case-sensitive. Values at the top that are no objects have
    the path ''. Each level of nesting is one pass over the documents, without
    a shuffle but for the counts.
    """
    def path(name: Column) -> Column:
        return F.when(F.col("path") == "", name).otherwise(F.concat_ws(".", "path", name)).alias("path")

    top = documents.select(F.lit("").alias("path"), F.array(column).alias("values"))
    kinds = top.select("path", F.explode(F.array_distinct(F.transform("values", kind))).alias("type"))
    level, found = top, []
    while True:
        counts = kinds.groupBy("path", "type").agg(F.count("*").alias("n_docs")).collect()
        # one row per path and type: what a collection's schema holds
        found += [tuple(row) for row in counts if row["path"] or row["type"] != "object"]
        if not any(row["type"] in ("object", "array") for row in counts):
            return documents.sparkSession.createDataFrame(found, "path string, type string, n_docs long")
        below = level.select("path", F.transform(_children(F.col("values")), lambda c: F.struct(
            c["key"].alias("name"), kind(c["value"]).alias("type"), c["value"].alias("value"))).alias("children"))
        kinds = below.select("path", F.explode(F.array_distinct(F.transform(
            "children", lambda c: F.struct(c["name"].alias("name"), c["type"].alias("type"))))).alias("found")).select(
            path(F.col("found.name")), "found.type")
        # only objects and arrays have anything below them
        nested = below.select("path", F.filter("children", lambda c: c["type"].isin("object", "array")).alias("children"))
        nested = nested.select("path", "children", F.explode(F.array_distinct("children.name")).alias("name"))
        level = nested.select(path(F.col("name")), F.transform(F.filter(
            "children", lambda c: c["name"] == F.col("name")), lambda c: c["value"]).alias("values"))
