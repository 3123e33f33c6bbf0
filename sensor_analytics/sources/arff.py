"""Reading ARFF files stored as lines (file_name, line_no, line).

The header (relation and attribute lines before ``@data``) is small and is
parsed per file; data lines are numbered per file by a distributed ranking
(one file may hold most of the lines, so no per-file window is used), split
into values on commas outside single quotes, and joined to their attribute
by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.numbers import parse_decimal, strip
from ..operators.positions import rank_within
from ..session import broadcast_if_small, materialize

# A value with the comma before it. Commas inside single quotes belong to the
# value, and a backslash escapes the next character. No part is tried twice,
# so the time is linear in the line's length.
VALUE = r"(?:^|,)((?:'(?:[^'\\]++|\\.)*+'|[^,'\\]++|\\.|['\\])*+)"
ATTRIBUTE_LINE = r"(?i)^@attribute\s+('[^']*'|\"[^\"]*\"|\S+)\s+(.+)$"
RELATION_LINE = r"(?i)^@relation\s+(.+)$"


def _unquote(c):
    return F.regexp_replace(F.regexp_replace(c, r"^'(.*)'$", "$1"), r'^"(.*)"$', "$1")


def _classified(lines: DataFrame) -> DataFrame:
    t = strip("line")
    low = F.lower(t)
    kind = (F.when(low.startswith("@relation"), F.lit("relation"))
            .when(low.startswith("@attribute"), F.lit("attribute"))
            .when(low.startswith("@data"), F.lit("data_start"))
            .otherwise(F.lit("row")))
    return (lines.where(~((t == "") | t.startswith("%")))
            .select("file_name", "line_no", t.alias("text"), kind.alias("kind")))


def _attr_type(raw_type):
    t = F.lower(strip(raw_type))
    return (F.when(t.isin("numeric", "real", "integer"), F.lit("numeric"))
            .when(t.startswith("{"), F.lit("nominal"))
            .when(t == "string", F.lit("string"))
            .when(t.startswith("date"), F.lit("date"))
            .otherwise(t))


def header(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(relations, attributes) of every file.

    relations: file_name, relation, data_start (line of ``@data``).
    attributes: file_name, attr_no (1-based), attr_name, attr_type, domain
    (nominal values, or null).
    """
    c = _classified(lines)
    starts = c.where(F.col("kind") == "data_start").groupBy("file_name").agg(
        F.min("line_no").alias("data_start"))
    rel = (c.where(F.col("kind") == "relation")
           .groupBy("file_name").agg(F.min_by("text", "line_no").alias("text"))
           .select("file_name", strip(_unquote(strip(F.regexp_extract("text", RELATION_LINE, 1))))
                   .alias("relation")))
    relations = rel.join(starts, "file_name", "full")
    attrs = (c.where(F.col("kind") == "attribute").join(starts, "file_name", "left")
             .where(F.col("data_start").isNull() | (F.col("line_no") < F.col("data_start"))))
    raw_type = F.regexp_extract("text", ATTRIBUTE_LINE, 2)
    # header lines only: a file's attribute list is small
    w = Window.partitionBy("file_name").orderBy("line_no")
    attributes = attrs.select(
        "file_name",
        F.row_number().over(w).cast("int").alias("attr_no"),
        _unquote(F.regexp_extract("text", ATTRIBUTE_LINE, 1)).alias("attr_name"),
        _attr_type(raw_type).alias("attr_type"),
        F.when(strip(raw_type).startswith("{"),
               F.transform(F.split(F.regexp_replace(strip(raw_type), r"^\{|\}$", ""), ","),
                           lambda v: _unquote(strip(v)))).alias("domain"))
    return relations, attributes


def data_rows(lines: DataFrame) -> DataFrame:
    """Data lines after ``@data`` with their 1-based row number per file."""
    c = _classified(lines)
    starts = c.where(F.col("kind") == "data_start").groupBy("file_name").agg(
        F.min("line_no").alias("data_start"))
    rows = c.join(starts, "file_name", "inner").where(
        F.col("line_no") > F.col("data_start"))
    return rank_within(rows.select("file_name", "line_no", "text"), ["file_name"],
                       [F.col("line_no")], "row_no")


def parse_values(lines: DataFrame) -> DataFrame:
    """One row per data value: file_name, row_no, attr_no, attr_name,
    attr_type, value (text, null for an unquoted '?') and num_value."""
    _, attributes = header(lines)
    rows = data_rows(lines)
    vals = rows.select("file_name", "row_no",
                       F.posexplode(F.regexp_extract_all("text", F.lit(VALUE), F.lit(1))).alias("pos", "raw"))
    raw = strip("raw")
    quoted = raw.rlike(r"^'.*'$") & (F.length(raw) >= 2)
    unquoted = F.regexp_replace(F.regexp_replace(raw, r"^'(.*)'$", "$1"), r"\\(.)", "$1")
    value = (F.when(quoted, strip(unquoted))
             .when(raw == "?", F.lit(None).cast("string"))
             .otherwise(raw))
    vals = vals.select("file_name", "row_no", (F.col("pos") + 1).cast("int").alias("attr_no"),
                       value.alias("value"))
    side = broadcast_if_small(attributes.select("file_name", "attr_no", "attr_name", "attr_type"))
    out = vals.join(side, ["file_name", "attr_no"], "left")
    return out.select("file_name", F.col("row_no").cast("int").alias("row_no"), "attr_no",
                      "attr_name", "attr_type", "value",
                      F.when(F.col("attr_type") == "numeric", parse_decimal("value")).alias("num_value"))


def relation_table(lines: DataFrame, relation: str) -> tuple[DataFrame, list]:
    """The data of every file whose relation is ``relation`` as a wide table
    (file_name, row_no, one string column per attribute) plus the attribute
    list [(name, type, domain)] over all such files, by position; the domain
    of a nominal attribute joins those of the files."""
    relations, attributes = header(lines)
    files = relations.where(F.col("relation") == relation).select("file_name")
    attrs = attributes.join(files, "file_name", "inner")
    merged = attrs.groupBy("attr_name").agg(
        F.max("attr_no").alias("attr_no"), F.min_by("attr_type", F.struct("file_name", "attr_no")).alias("attr_type"),
        F.array_distinct(F.flatten(F.collect_list("domain"))).alias("domain"))
    # a handful of header lines, however many files have them
    attr_list = [(r.attr_name, r.attr_type, r.domain or None)
                 for r in merged.orderBy("attr_no", "attr_name").collect()]
    vals = parse_values(lines.join(files, "file_name", "left_semi"))
    names = [a[0] for a in attr_list]
    if not names:
        return vals.select("file_name", "row_no").distinct(), []
    wide = (vals.groupBy("file_name", "row_no")
            .pivot("attr_name", names)
            .agg(F.first("value")))
    return wide, attr_list


def infer_attributes(df: DataFrame, columns: list[str], max_nominal: int = 1000) -> DataFrame:
    """Infer an ARFF attribute per text column over the whole table.

    A column is 'numeric' when every non-missing value (null and empty text
    are missing), trimmed, is a decimal number; otherwise 'nominal' when it
    has at most ``max_nominal`` distinct values (exact text), else 'string'.
    Domains (code-point order) are gathered only for nominal columns, so a
    free-text column never builds a large list in one task.
    """
    from ..functions.numbers import is_decimal_text

    def values_of(numbered: list[tuple[int, str]]) -> DataFrame:
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("attr_no"), F.lit(c).alias("name"), F.col(c).cast("string").alias("value"))
            for i, c in numbered])).alias("p")).select("p.*")
        return pairs.where(F.col("value").isNotNull() & (F.col("value") != ""))

    # long texts are told apart by a digest, longer than any text taken as it is
    text = F.when(F.length("value") < 64, F.col("value")).otherwise(F.concat(F.lit("#"), F.sha2("value", 256)))
    present = values_of([(i + 1, c) for i, c in enumerate(columns)]).select(
        "attr_no", "name", is_decimal_text("value").alias("is_number"), text.alias("value")).distinct()
    stats = present.groupBy("attr_no", "name").agg(
        F.count(F.lit(1)).alias("n_values"), F.bool_and("is_number").alias("all_numeric"))
    names = df.sparkSession.createDataFrame(
        [(i + 1, c) for i, c in enumerate(columns)], "attr_no int, name string")
    stats = names.join(stats, ["attr_no", "name"], "left").select(
        "attr_no", "name", F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        F.coalesce("all_numeric", F.lit(True)).alias("all_numeric"))
    kind = (F.when(F.col("all_numeric"), F.lit("numeric"))
            .when(F.col("n_values") <= max_nominal, F.lit("nominal"))
            .otherwise(F.lit("string")))
    stats = stats.withColumn("arff_type", kind)
    stats = materialize(stats)
    nominal = [(r["attr_no"], r["name"]) for r in stats.where(F.col("arff_type") == "nominal").collect()]
    if nominal:
        domains = values_of(nominal).distinct().groupBy("attr_no").agg(
            F.array_sort(F.collect_list("value")).alias("domain"))
    else:
        domains = df.sparkSession.createDataFrame([], "attr_no int, domain array<string>")
    return (stats.join(domains, "attr_no", "left")
            .select(F.col("attr_no").cast("int"), "name", "arff_type", "n_values", "domain"))
