"""Helpers shared by the corpus operators: ASCII lower-casing, word patterns and
row keys."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# What stands between words of ASCII digits, ASCII lower-case letters and
# everything beyond ASCII.
BETWEEN_LETTER_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# ASCII white space, which stands between words of anything else.
BETWEEN_SPACED_WORDS = r"[\x20\x09-\x0D]+"


def lower_ascii(c: Column | str) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def split_words(c: Column | str, between: str) -> Column:
    """The words of a text, in order; none for null. Splitting takes linear
    time, while each match of ``regexp_extract_all`` copies the whole text."""
    return F.array_remove(F.split(F.coalesce(c, F.lit("")), between), "")


def letter_words(c: Column | str) -> Column:
    """The lower-cased letter words of a text, in order; none for null."""
    return split_words(lower_ascii(c), BETWEEN_LETTER_WORDS)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row however
    often the body (or a lambda inside it) refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def row_key() -> Column:
    """A never-null key of a document: its id and a hash of its text, so that
    null ids, and ids repeated with other texts, stay apart in joins."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def unused_name(docs: DataFrame, name: str) -> str:
    """A name for a helper column that no input column has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_results(docs: DataFrame, results: dict[str, Column]) -> DataFrame:
    """The input rows with result columns, which replace input columns of the
    same name (letter case aside)."""
    taken = {name.lower() for name in results}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken]
    return docs.select(*kept, *[c.alias(name) for name, c in results.items()])
