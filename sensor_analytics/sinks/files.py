"""Writing results as text lines, CSV and ARFF.

Writers are sharded: every task writes its own part file, and nothing is
funnelled through one task unless a single file is explicitly requested.
ARFF output keeps every header line before any data line: the header is
its own first partition (part files are read back in name order), or, when
a file is written per shard, each shard's rows are sorted header-first
inside the one task that writes that shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import with_shortest_texts

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def with_texts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add the texts of double columns for :func:`lines_of` beforehand, where
    they are fewer than the lines: a day's mean is worked out once this way."""
    return with_shortest_texts(df, {f"__t_{c}": F.col(c) for c in cols})


def _text_columns(df: DataFrame, cols: list[str], null_text: str, keep_point: bool,
                  quote_strings: bool = False) -> DataFrame:
    """Add one text column ``__t_<name>`` per column: integers plainly,
    doubles as the shortest round-trip decimal, dates as yyyy-MM-dd, arrays
    joined without brackets, strings optionally quoted; nulls as
    ``null_text``. Texts that :func:`with_texts` has added are kept."""
    ready = [c for c in cols if f"__t_{c}" in df.columns]
    cols = [c for c in cols if c not in ready]
    fractional = {c: c for c in cols if isinstance(df.schema[c].dataType, _FRACTIONAL)}
    staged = with_shortest_texts(df, {f"__t_{c}": F.col(c) for c in fractional},
                                 keep_point=keep_point)
    extra = []
    for c in cols:
        if c in fractional:
            continue
        dtype = df.schema[c].dataType
        col = F.col(c)
        if isinstance(dtype, T.DateType):
            text = F.date_format(col, "yyyy-MM-dd")
        elif isinstance(dtype, T.ArrayType):
            text = F.array_join(F.transform(col, lambda x: x.cast("string")), " ")
            if quote_strings:
                text = F.concat(F.lit("'"), text, F.lit("'"))
        elif isinstance(dtype, T.StringType) and quote_strings:
            text = F.concat(F.lit("'"), F.regexp_replace(col, r"(['\\])", r"\\$1"), F.lit("'"))
        else:
            text = col.cast("string")
        extra.append(text.alias(f"__t_{c}"))
    return staged.select("*", *extra)


def lines_of(df: DataFrame, cols: list[str], null_text: str = "null", keep_point: bool = True,
             quote_strings: bool = False, strip_brackets: bool = True,
             keep: list[str] | None = None) -> DataFrame:
    """Each row as one comma-joined ``line`` (plus the ``keep`` columns)."""
    staged = _text_columns(df, cols, null_text, keep_point, quote_strings)
    line = F.concat_ws(",", *[F.coalesce(F.col(f"__t_{c}"), F.lit(null_text)) for c in cols])
    if strip_brackets:
        line = F.regexp_replace(line, r"[\[\]]", "")
    return staged.select(*(keep or []), line.alias("line"))


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with text files holding the ``line`` column; one
    file only when asked (that funnels all lines through one task)."""
    out = lines.select("line")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header line; doubles are written losslessly."""
    fractional = [f.name for f in df.schema.fields if isinstance(f.dataType, _FRACTIONAL)]
    staged = with_shortest_texts(df, {f"__t_{c}": F.col(c) for c in fractional})
    cols = []
    for f in df.schema.fields:
        if f.name in fractional:
            cols.append(F.col(f"__t_{f.name}").alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(f.name, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name))
    staged.select(*cols).write.mode(mode).option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with its declared types."""
    text = spark.read.option("header", True).csv(path)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ------------------------------------------------------------------- ARFF ---

def arff_type(dtype: T.DataType) -> str:
    if isinstance(dtype, (*_INTEGRAL, *_FRACTIONAL)):
        return "NUMERIC"
    if isinstance(dtype, T.DateType):
        return 'DATE "yyyy-MM-dd"'
    return "STRING"


def arff_header(relation: str, attributes: list[tuple[str, str]]) -> list[str]:
    """Header lines: relation, one attribute line per (name, type), data."""
    return ([f"@RELATION {relation}"]
            + [f"@ATTRIBUTE {name} {typ}" for name, typ in attributes]
            + ["@DATA"])


def arff_lines(df: DataFrame, relation: str, cols: list[str] | None = None,
               attributes: list[tuple[str, str]] | None = None) -> DataFrame:
    """Header and data lines of one relation: section ('header'/'data'),
    seq (1-based for header lines, null for data) and line."""
    spark = df.sparkSession
    cols = cols or df.columns
    attributes = attributes or [(c, arff_type(df.schema[c].dataType)) for c in cols]
    head = spark.createDataFrame(
        [("header", i + 1, line) for i, line in enumerate(arff_header(relation, attributes))],
        "section string, seq int, line string")
    data = lines_of(df, cols, null_text="?", quote_strings=True, strip_brackets=False).select(
        F.lit("data").alias("section"), F.lit(None).cast("int").alias("seq"), "line")
    return head.unionByName(data)


def write_arff(lines: DataFrame, path: str) -> None:
    """Write the lines of :func:`arff_lines` to ``path``. The header rows
    form the first partition, so the first part file holds the header and
    the data follows in the other parts."""
    head = lines.where(F.col("section") == "header").orderBy("seq").coalesce(1)
    data = lines.where(F.col("section") == "data")
    head.select("line").union(data.select("line")).write.mode("overwrite").text(path)


def write_arff_per_shard(lines: DataFrame, path: str, shard: str, order: list[str]) -> None:
    """One ARFF file per shard value: rows are hash-partitioned by shard and
    sorted by ``order`` (header first) inside the task writing the shard."""
    (lines.repartition(shard).sortWithinPartitions(shard, *order)
     .select(shard, "line").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(shard).text(path))
