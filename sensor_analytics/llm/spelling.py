"""Group spelling variants of the words of a corpus.

A word with a marked end has as many rotations as letters. Cut one letter out
of it and rotate the word so that the gap comes last: every word that differs
by a replaced letter at that place has the same rotation up to the gap, and the
word without the letter has exactly this rotation. Sorted rotations therefore
bring all words at one edit together, in groups no larger than the alphabet,
and one scan of each group finds every word's neighbours there.

A rotation is held as a pair of 62-bit fingerprints computed from running sums,
so a word of a million letters needs a million short rows and not a million
copies of itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensor_analytics.operators.positions import global_rank
from sensor_analytics.session import stored

MIN_LETTERS = 5
MIN_COUNT = 3
# A word is taken as a variant of a neighbour at least this many times as
# frequent.
DOMINANCE = 2

# Letters in Latin-1: A-Z, a-z and everything from U+00C0; all else is a space.
LETTERS = bytes(c if chr(c).isascii() and chr(c).isalpha() or c >= 0xC0 else 32 for c in range(256)).lower()
# Distinct words, and letters read for them, after which a task passes its
# counts on.
HELD_WORDS = 100_000
HELD_LETTERS = 100_000_000
ROWS_AT_ONCE = 250
PRIME = (1 << 31) - 1
BASES = (1_000_003, 2_000_000_011)
LETTERS_AT_ONCE = 50_000


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that few texts are held as Python strings."""
    return (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))


def words_of(text: str) -> list[bytes]:
    """Runs of Latin letters in Latin-1, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of Latin letters with their number of occurrences ``n`` in all
    texts. Only A-Z are lower-cased. Null and empty texts have no words;
    repeated rows count as often as they stand there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        letters = 0

        def taken() -> pa.RecordBatch:
            found = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= min_letters]
            return pa.RecordBatch.from_pydict({"word": pa.array([word for word, _ in found], pa.string()),
                                               "n": pa.array([n for _, n in found], pa.int64())})

        for rows in few_rows(batches):
            for text in rows.column("text").to_pylist():
                if text:
                    counts.update(words_of(text))
                    letters += len(text)
                if len(counts) > HELD_WORDS or letters > HELD_LETTERS:
                    yield taken()
                    counts.clear()
                    letters = 0
        yield taken()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


def powers(base: int, count: int) -> np.ndarray:
    result = np.ones(1, np.int64)
    while len(result) < count:
        result = np.concatenate([result, result * pow(base, len(result), PRIME) % PRIME])
    return result[:count]


def rotations(words: list[str], ranks: np.ndarray) -> pd.DataFrame:
    """Rotations of the words: whole (``edit`` 0), and without the last letter
    (1, or 2 where the same letter follows, so that taking either of two equal
    letters out counts once)."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = np.array([len(w) for w in words])
    start = np.r_[0, np.cumsum(lengths)]
    word = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(letters)) - start[word]
    gap = np.arange(len(letters))
    # every place between letters, the ends of the word included
    cut_word = np.repeat(np.arange(len(words)), lengths + 1)
    cut = np.arange(len(cut_word)) - cut_word
    keys = []
    for base in BASES:
        power = powers(base, int(lengths.max(initial=1)))
        before = np.r_[0, np.cumsum(letters * power[at] % PRIME)]
        after = np.r_[0, np.cumsum(letters * power[lengths[word] - 1 - at] % PRIME)]

        def key(of: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
            head = (before[left] - before[start[of]]) % PRIME
            return (head << 31) | ((after[start[of + 1]] - after[right]) % PRIME)

        keys.append(np.r_[key(cut_word, cut, cut), key(word, gap, gap + 1)])
    twin = np.r_[(letters[1:] == letters[:-1]) & (word[1:] == word[:-1]), np.zeros(min(1, len(letters)), bool)]
    return pd.DataFrame({"a": keys[0], "b": keys[1], "rank": ranks[np.r_[cut_word, word]],
                         "edit": np.r_[np.zeros(len(cut_word), np.int64), 1 + twin]})


def scan_groups(a: np.ndarray, b: np.ndarray, rank: np.ndarray, edit: np.ndarray) -> pd.DataFrame:
    """The neighbours that each word has in its group of equal rotations: how
    many, and the smallest rank. Words without a letter are all at one edit from
    each other, and from the whole word unless an equal letter counts already."""
    starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    sizes = np.diff(np.r_[starts, len(a)])
    shared = np.repeat(sizes > 1, sizes)
    rank, edit, sizes = rank[shared], edit[shared], sizes[sizes > 1]
    if not len(sizes):
        return pd.DataFrame({"rank": rank, "n": rank, "best": rank})
    starts, group = np.r_[0, np.cumsum(sizes)[:-1]], np.repeat(np.arange(len(sizes)), sizes)
    none = np.iinfo(np.int64).max

    def smallest(of: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(np.where(of, rank, none), starts)[group]

    gap, single, whole = edit > 0, edit == 1, smallest(edit == 0)
    first = smallest(gap)
    other = np.where(rank == first, smallest(gap & (rank != first)), first)
    best = np.where(gap, np.minimum(other, np.where(single, whole, none)), smallest(single))
    n = np.where(gap, np.add.reduceat(gap, starts, dtype=np.int64)[group] - 1 + (single & (whole < none)),
                 np.add.reduceat(single, starts, dtype=np.int64)[group])
    return pd.DataFrame({"rank": rank, "n": n, "best": best})[n > 0]


def nearest_words(ranked: DataFrame) -> DataFrame:
    """For every word with a neighbour at one edit: ``rank``, ``n_near`` and
    ``best``, the smallest rank among its neighbours."""

    def rotate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block = batch["word"].str.len().cumsum() // LETTERS_AT_ONCE
            for _, part in batch.groupby(block):
                yield rotations(part["word"].tolist(), part["rank"].to_numpy())

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((4, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, batch.to_numpy(np.int64).T], axis=1)
            # the last group may go on in the next batch
            last = int(np.argmax((rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1]))) if rows.size else 0
            held = rows[:, last:]
            if last:
                yield scan_groups(*rows[:, :last])
        if held.size:
            yield scan_groups(*held)

    rotated = ranked.select("word", "rank").mapInPandas(rotate, "a long, b long, rank long, edit long")
    found = rotated.repartition("a", "b").sortWithinPartitions("a", "b").mapInPandas(scan, "rank long, n long, best long")
    return found.groupBy("rank").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))


def follow(links: DataFrame) -> DataFrame:
    """The last node that each node leads to: ``(node, last)``. Every step
    doubles the distance covered."""
    links = stored(links.select("node", F.col("next").alias("last"), F.lit(True).alias("moved")), "forms")
    while links.where("moved").limit(1).count():
        ahead = links.select(F.col("node").alias("last"), F.col("last").alias("further"))
        links = stored(links.join(ahead, "last", "left").select(
            "node", F.coalesce("further", "last").alias("last"), F.col("further").isNotNull().alias("moved")), "forms")
    return links.select("node", "last")


def group_spellings(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per word of the documents' texts: ``word``, its more usual
    ``form``, the ``root`` that forms lead to, its occurrences ``n``, the number
    of words at one edit ``n_near``, and the form's occurrences ``form_n``.

    The form is the most frequent word that differs by one inserted, deleted or
    replaced letter (of equally frequent ones the first in code-point order), if
    it is at least twice as frequent; else null, and the root is the word
    itself. Only ``text`` is read; an empty table gives no rows.
    """
    words = count_words(docs, min_letters, min_count)
    ranked = stored(global_rank(words, [F.desc("n"), F.asc("word")]), "words")
    best = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = stored(ranked.join(nearest_words(ranked), "rank", "left").join(best, "best", "left").withColumn(
        "usual", F.col("form_n") >= DOMINANCE * F.col("n")), "neighbours")
    roots = follow(near.where("usual").select(F.col("rank").alias("node"), F.col("best").alias("next")))
    named = roots.join(ranked, roots["last"] == ranked["rank"]).select(F.col("node").alias("rank"),
                                                                       F.col("word").alias("root"))
    return near.join(named, "rank", "left").select(
        "word", F.when(F.col("usual"), F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("usual"), F.col("form_n")).alias("form_n"))
