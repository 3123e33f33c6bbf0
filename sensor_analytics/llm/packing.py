"""Pack tokenised documents into fixed-size training sequences.

Every document is tokenised whole and ends with an end-of-document id. Parts
of full sequence length become sequences of their own; what remains is cut
into pieces and balanced over windows by Karmarkar-Karp multiway differencing:
the two partial partitions with the largest imbalance are merged so that the
fullest window of one meets the emptiest of the other, until one partition is
left whose windows are nearly equal. When a window exceeds the capacity, the
number of windows rises by one and the balancing is repeated.

Each task packs its own rows in blocks of a fixed number of windows, so
nothing is shuffled, memory is bounded by a block, and a lost task repeats
only its own rows.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_analytics.sources.tables import table_path

CAPACITY = 2048
END_OF_DOCUMENT = 1
# Windows balanced together, tokens left free per window for the balancing,
# and the longest piece that a remainder is cut into.
BLOCK_WINDOWS = 32
SLACK = 16
PIECE = 512

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Strings that a vocabulary takes as one token wherever they stand in a text.
SPECIAL_TOKENS = {"byte_bpe_50k": {"<|endoftext|>": 50256}}

# The fast encoder fails on about a million blanks in a row.
MAX_BLANKS = 100_000

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, "
                "sequence_id long, offset long, token_ids binary")


@lru_cache(maxsize=4)
def read_byte_bpe(folder: str, name: str = "byte_bpe_50k"):
    """A byte-level BPE vocabulary as a fast encoder."""
    import tiktoken

    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS.get(name, {}))


def has_long_blank(text: str) -> bool:
    return len(text) > MAX_BLANKS and any(m.end() - m.start() > MAX_BLANKS for m in re.finditer(r"\s+", text))


@lru_cache(maxsize=2)
def read_full_tokenizer(folder: str, name: str):
    """The same vocabulary for any text, several times slower."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, f"{name}.json"))


def token_ids(text: str | None, folder: str, name: str = "byte_bpe_50k") -> list[int]:
    """The token ids of a text; none for null and empty ones."""
    if not text:
        return []
    if has_long_blank(text):
        return read_full_tokenizer(folder, name).encode(text, add_special_tokens=False).ids
    return read_byte_bpe(folder, name).encode(text, allowed_special="all")


def balance(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by multiway differencing.

    A partial partition is a row of window sums in descending order with the
    first and last piece of each window's chain; merging two partitions adds
    one's sums to the other's in reverse order and links their chains.
    """
    n = len(lengths)
    follower = np.full(n + 1, -1)
    empty = np.full(windows - 1, -1)
    heap = [(-int(size), i, np.r_[int(size), np.zeros(windows - 1, np.int64)], np.r_[i, empty], np.r_[i, empty])
            for i, size in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, sums, first, last = heapq.heappop(heap)
        _, _, sums2, first2, last2 = heapq.heappop(heap)
        sums2, first2, last2 = sums2[::-1], first2[::-1], last2[::-1]
        both = (last >= 0) & (first2 >= 0)
        follower[last[both]] = first2[both]
        sums = sums + sums2
        order = np.argsort(-sums, kind="stable")
        first, last = np.where(first < 0, first2, first), np.where(last2 < 0, last, last2)
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), tie, sums, first[order], last[order]))
    window = np.empty(n, np.int64)
    for w, piece in enumerate(heap[0][3].tolist()):
        while piece >= 0:
            window[piece] = w
            piece = follower[piece]
    return window


def fill(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Balance pieces over the fewest windows that hold them."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = balance(lengths, windows)
        if np.bincount(window, lengths).max() <= capacity:
            return window
        windows += 1


class _Packer:
    """Collects the pieces of one task and emits them block by block."""

    def __init__(self, capacity: int, task: int):
        self.capacity, self.next_sequence = capacity, task << 40
        self.room = BLOCK_WINDOWS * (capacity - min(SLACK, capacity // 64))
        self.open: list[tuple] = []
        self.rows: list[tuple] = []
        self.free = self.room

    def add(self, doc_id, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.capacity:
            self.rows.append((doc_id, start, self.capacity, total, self.next_sequence, 0,
                              ids[start:start + self.capacity].tobytes()))
            self.next_sequence += 1
            start += self.capacity
        longest = min(PIECE, self.capacity)
        while start < total:
            parts = -(-(total - start) // longest)
            size = min(-(-(total - start) // parts), self.free)
            self.open.append((doc_id, start, size, total, ids[start:start + size].tobytes()))
            self.free -= size
            start += size
            if not self.free:
                self.close()

    def close(self) -> None:
        if self.open:
            lengths = np.array([piece[2] for piece in self.open])
            window = fill(lengths, self.capacity)
            order = np.argsort(window, kind="stable")
            offset, previous = 0, -1
            for i in order.tolist():
                if window[i] != previous:
                    offset, previous = 0, window[i]
                doc_id, start, size, total, ids = self.open[i]
                self.rows.append((doc_id, start, size, total, self.next_sequence + int(previous), offset, ids))
                offset += size
            self.next_sequence += int(window.max()) + 1
        self.open, self.free = [], self.room

    def taken(self) -> pd.DataFrame:
        frame = pd.DataFrame(self.rows, columns=["doc_id", "start", "length", "doc_tokens",
                                                 "sequence_id", "offset", "token_ids"])
        frame["doc_id"] = frame["doc_id"].astype("Int64")
        self.rows = []
        return frame


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` (all its ids, end id included),
    ``sequence_id``, ``offset`` (place in the sequence, without gaps from 0)
    and ``token_ids`` (little-endian unsigned 32-bit). A null or empty text is
    the end id alone; repeated rows and null ids are packed like any others;
    other input columns are ignored; an empty table gives no rows.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = _Packer(capacity, TaskContext.get().partitionId())
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = [*token_ids(text, folder), END_OF_DOCUMENT]
                packer.add(None if doc_id is pd.NA else doc_id, np.array(ids, "<u4"))
                if len(packer.rows) >= 2000:
                    yield packer.taken()
        packer.close()
        if packer.rows:
            yield packer.taken()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pack, PIECE_SCHEMA)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all stored documents and return every piece with a checksum of
    its token ids, to verify a packing against the documents."""
    pieces = pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
