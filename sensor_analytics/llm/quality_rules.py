"""Quality rules for documents: repetition, and how a tokeniser takes a text.

A public byte-level vocabulary splits ordinary prose of a language into tokens
of a typical length and variety. Junk departs from it: symbols and random
strings give short tokens or lone bytes, repetition gives few different ones.
The typical range of each measure is found per language over the corpus.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_analytics.session import stored
from sensor_analytics.llm.packing import MAX_BLANKS, has_long_blank, read_byte_bpe
from sensor_analytics.sources.tables import table_path

VOCABULARY = "byte_bpe_multi_50k"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
# A measure is out of band when it lies further from the quartiles of its
# language than this many times the distance between them.
BAND_WIDTH = 4.0
TYPICAL_WORDS = 300.0
MEASURES = ("chars_per_token", "byte_share", "token_entropy")


@lru_cache(maxsize=2)
def vocabulary(folder: str, name: str):
    """An encoder, and for each id whether it is a part of a character only."""
    encoder = read_byte_bpe(folder, name)
    partial = np.zeros(encoder.n_vocab, bool)
    for token in range(encoder.n_vocab):
        try:
            encoder.decode_single_token_bytes(token).decode()
        except UnicodeDecodeError:
            partial[token] = True
        except KeyError:  # the vocabulary leaves this id free
            continue
    return encoder, partial


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows that occur at least twice, the first included."""
    if len(words) < window + 1:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, xxhash.xxh64_intdigest(w)) for w in words], np.uint64)
    windows = len(words) - window + 1
    hashes = np.zeros(windows, np.uint64)
    for i in range(window):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + ids[i:i + windows]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    twice = np.zeros(windows, np.int64)
    twice[order[1:][same]] = 1
    twice[order[:-1][same]] = 1
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:windows] += twice
    covered[window:window + windows] -= twice
    return int((covered.cumsum()[:-1] > 0).sum())


def repeated_line_count(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def vocabulary_ids(text: str, encoder) -> np.ndarray:
    """Token ids of a text. One with very long blanks is taken in parts, which
    may change a token at each cut and no measure noticeably."""
    parts = re.findall(f"(?s).{{1,{MAX_BLANKS}}}", text) if has_long_blank(text) else [text]
    return np.array([i for part in parts for i in encoder.encode_ordinary(part)], np.int64)


def measure_text(text: str | None, encoder, partial: np.ndarray) -> tuple:
    data = text.encode() if text else b""
    words = data.split()
    ids = vocabulary_ids(text or "", encoder)
    if len(ids):
        shares = np.unique(ids, return_counts=True)[1] / len(ids)
        measures = (len(text) / len(ids), float(partial[ids].mean()),
                    float(-(shares * np.log2(shares)).sum() / np.log2(len(ids) + 1)))
    else:
        measures = (None, None, None)
    white = len(data) - len(data.translate(None, WHITE_SPACE))
    return (len(words), len(text or "") - white, len(data) - len(data.translate(None, SYMBOLS)),
            repeated_line_count(data), repeated_words(words), *measures)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURE_SCHEMA = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{m} double" for m in MEASURES)])


def apply_quality_rules(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``lang``, word, character, symbol and
    repetition counts, the tokeniser's measures, ``base_failed`` (too few
    words, or too many repeated ones) and ``kept``.

    A document that passes the base rules is kept if its measures lie within
    its language's bands: characters per token and entropy not too low or
    high, lone bytes not too many. Bands come from all documents that pass the
    base rules; a null language is a language of its own. Null and empty texts
    have no words and fail; repeated rows get equal results.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def measure(texts: pd.Series) -> pd.DataFrame:
        encoder, partial = vocabulary(folder, VOCABULARY)
        frame = pd.DataFrame([measure_text(t, encoder, partial) for t in texts], columns=[*COUNTS, *MEASURES])
        return frame.astype({m: "float64" for m in MEASURES})

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    measured = docs.select("doc_id", lang.alias("lang"),
                           F.pandas_udf(measure, MEASURE_SCHEMA)(F.coalesce("text", F.lit(""))).alias("m"))
    measured = stored(measured.select("doc_id", "lang", "m.*").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))), "measures")

    bands = measured.where(~F.col("base_failed")).groupBy(F.col("lang").alias("band_lang")).agg(
        *[F.percentile_approx(m, [0.25, 0.75], 10_000).alias(f"{m}_band") for m in MEASURES])

    def inside(m: str):
        low, high = F.col(f"{m}_band")[0], F.col(f"{m}_band")[1]
        # some room even where documents hardly differ, and more for short
        # texts, whose measures scatter with the root of their length
        room = BAND_WIDTH * F.greatest(high - low, 0.02 * F.abs(high), F.lit(0.005)) * F.sqrt(
            F.greatest(F.lit(1.0), TYPICAL_WORDS / F.greatest(F.col("n_words"), F.lit(1))))
        return F.col(m).between(low - room, high + room)

    kept = ~F.col("base_failed") & F.coalesce(inside(MEASURES[0]) & inside(MEASURES[1]) & inside(MEASURES[2]),
                                              F.lit(False))
    joined = measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    return joined.select(*measured.columns, kept.alias("kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every stored document."""
    ruled = apply_quality_rules(spark.read.parquet(table_path(data_dir, "documents")))
    return ruled.select("doc_id", *COUNTS, "base_failed", "kept", "lang", *MEASURES)
