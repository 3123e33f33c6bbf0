"""Wind observations stored as documents.

Documents carry ``num`` (satellite), ``tiempo`` (ordinal day as text) and
four doubles. They are read with a declared schema rather than by inference,
so a sparse or partly missing field never changes the column types, and the
document id is flattened to a plain string column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.days import day_from_text, ordinal_to_date, valid_day_of_year

# Layout of dumped documents. The id may be plain text or a {"$oid": ...}
# object; declared as text, an object arrives as its JSON.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("Num", T.IntegerType()),
    T.StructField("Tiempo", T.StringType()),
    T.StructField("latitud", T.DoubleType()),
    T.StructField("longitud", T.DoubleType()),
    T.StructField("wind_Speed", T.DoubleType()),
    T.StructField("wind_dir", T.DoubleType()),
])

DOC_COLUMNS = ("doc_id", "satellite", "day", "lat", "lon", "speed", "direction")


def read_document_dump(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Read a document dump (JSON lines by default) with the declared schema
    and flatten its ids, plain or wrapped, into ``doc_id``. Accepts any
    file-based format Spark reads, or a connector name installed on the
    cluster."""
    raw = spark.read.format(fmt).schema(DOCUMENT_SCHEMA).load(path)
    wrapped = F.when(F.col("_id").startswith("{"), F.get_json_object("_id", "$['$oid']"))
    return raw.select(F.coalesce(wrapped, "_id").alias("doc_id"), *[
        F.col(f.name).alias(f.name.lower()) for f in DOCUMENT_SCHEMA.fields[1:]])


def load_document_dump(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a dump in the common observation vocabulary; documents
    with missing fields stay, with nulls."""
    return typed_docs(read_document_dump(spark, path))


def conform(raw: DataFrame) -> DataFrame:
    """Select the stored fields by name with their declared types."""
    return raw.select(
        F.col("doc_id").cast("string").alias("doc_id"),
        F.col("num").cast("int").alias("num"),
        F.col("tiempo").cast("string").alias("tiempo"),
        F.col("latitud").cast("double").alias("latitud"),
        F.col("longitud").cast("double").alias("longitud"),
        F.col("wind_speed").cast("double").alias("wind_speed"),
        F.col("wind_dir").cast("double").alias("wind_dir"),
    )


def typed_docs(raw: DataFrame) -> DataFrame:
    """Documents in the common observation vocabulary; day is null unless
    tiempo is exactly seven digits after trimming."""
    return raw.select(
        "doc_id",
        F.col("num").cast("int").alias("satellite"),
        day_from_text("tiempo").alias("day"),
        F.col("latitud").alias("lat"),
        F.col("longitud").alias("lon"),
        F.col("wind_speed").alias("speed"),
        F.col("wind_dir").alias("direction"),
    )


def doc_is_valid():
    """Validity of a typed document as one boolean column."""
    c = F.col
    return (c("day").isNotNull() & valid_day_of_year(c("day"))
            & c("satellite").isNotNull() & c("lat").isNotNull() & c("lon").isNotNull()
            & c("speed").isNotNull() & c("direction").isNotNull()
            & c("lat").between(-90, 90) & c("lon").between(0, 360)
            & (c("speed") >= 0) & c("direction").between(0, 360))


def valid_docs(raw: DataFrame) -> DataFrame:
    """Valid documents with their calendar date."""
    t = typed_docs(raw)
    return (t.where(F.coalesce(doc_is_valid(), F.lit(False)))
            .select("doc_id", "satellite", "day", ordinal_to_date("day").alias("date"),
                    "lat", "lon", "speed", "direction"))


def invalid_docs(raw: DataFrame) -> DataFrame:
    """Documents that fail validation, for the quarantine table."""
    t = typed_docs(raw)
    return t.where(~F.coalesce(doc_is_valid(), F.lit(False)))


def day_counts(raw: DataFrame) -> DataFrame:
    """Per non-null day: documents (repeats counted) and distinct satellites."""
    t = typed_docs(raw).where(F.col("day").isNotNull())
    return t.groupBy("day").agg(F.count(F.lit(1)).alias("n_docs"),
                                F.countDistinct("satellite").alias("n_satellites"))
