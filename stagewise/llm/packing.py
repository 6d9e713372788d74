"""Packing tokenised documents into sequences of fixed capacity.

Where a piece goes depends only on its length, and there are at most ``capacity`` lengths.  So Spark
counts pieces by length, the driver plans over that small histogram, and each piece finds its place from
its length and its rank among the pieces of that length.  No row of the corpus reaches the driver.

The plan fills sequences exactly where it can: for the longest piece left it looks up one, two or three
lengths that sum to the gap and are still available, and uses the combination as often as the
counts allow.  What finds no exact complement goes where it fits best.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagewise.llm.batches import map_texts
from stagewise.llm.tables import stored

CAPACITY = 2048
SEPARATOR = 0
#: Encoded words kept by a Python worker, of so many characters at most: about 200 MB.
CACHED_WORDS = 600_000
LONGEST_CACHED = 32
#: The byte-level vocabulary's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class WordEncoder(dict):
    """Token ids of texts as little-endian bytes, each distinct word encoded once.

    The pattern always splits before a space that a visible character follows.  A space before more
    white space is no such place (None in the cache); texts that hold one are encoded whole.
    """

    def __init__(self, ranks_file: str) -> None:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._codec = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    def _ids(self, text: str) -> bytes:
        ids = self._codec.encode(text, allowed_special="all") if END_OF_TEXT in text else self._codec.encode_ordinary(text)
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = None if not word or word[0].isspace() else self._ids(" " + word)
        if len(word) <= LONGEST_CACHED:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            return self._ids(first) + b"".join(map(self.__getitem__, words)) if END_OF_TEXT not in text else self._ids(text)
        except TypeError:
            return self._ids(text)


_encoders: dict[str, WordEncoder] = {}


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, separator: int = SEPARATOR,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids and the separator, cut into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder.  A null text is empty: one piece
    with the separator alone.  Returns doc_id, piece, start, length and ids_crc32 (over 4-byte little-endian ids).
    """
    end = np.array([separator], "<u4").tobytes()

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        if ranks_file not in _encoders:
            _encoders[ranks_file] = WordEncoder(ranks_file)
        encode = _encoders[ranks_file].encode
        rows = []
        for name, words in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = (encode(words) if words else b"") + end
            size, start = len(ids) // 4, 0
            stop = size % capacity or capacity
            for piece in range(-(-size // capacity)):
                rows.append((name, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                start, stop = stop, stop + capacity
        columns = zip(*rows)
        return pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                               ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return map_texts(rows, build, "doc_id long, piece int, start long, length long, ids_crc32 long")


def exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths that sum to ``gap``, the longest first; empty if there are none."""
    if left[gap]:
        return (gap,)

    def pair(gap: int, most: int) -> tuple[int, ...]:
        first = np.arange(min(most, gap - 1), (gap - 1) // 2, -1)
        fits = first[(left[first] > 0) & (left[gap - first] > (first == gap - first))]
        return (int(fits[0]), gap - int(fits[0])) if len(fits) else ()

    if found := pair(gap, gap):
        return found
    for first in np.flatnonzero(left[:max(gap - 1, 0)])[::-1].tolist():
        if 3 * first < gap:
            break
        left[first] -= 1
        rest = pair(gap - first, first)
        left[first] += 1
        if rest:
            return (first, *rest)
    return ()


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)``: what each kind of sequence holds, and how many sequences are of that kind."""
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    plan, open_kinds = [], defaultdict(list)
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            fill = exact_fill(left, capacity - length) if length < capacity else ()
            left[length] += 1
            if not fill and length < capacity:
                break
            kind = (length, *fill)
            times = min(int(left[x]) // kind.count(x) for x in kind)
            for x in kind:
                left[x] -= times
            plan.append((kind, times))
        while left[length]:  # best fit: the fullest sequences that still take this length
            gap = min((g for g, kinds in open_kinds.items() if kinds and g >= length), default=None)
            kind, times = open_kinds[gap].pop() if gap else ((), int(left[length]))
            fits = 1 if gap else capacity // length
            used = min(times, int(left[length]) // fits) if fits <= left[length] else 1
            fits = min(fits, int(left[length]))
            if gap and used < times:
                open_kinds[gap].append((kind, times - used))
            left[length] -= used * fits
            gap = (gap or capacity) - fits * length
            (open_kinds[gap] if gap else plan).append((kind + (length,) * fits, used))
    return plan + [kind for kinds in open_kinds.values() for kind in kinds]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless from 0, at most ``capacity`` in a sequence.

    ``pieces`` is read several times and must give the same rows each time, as a stored table does.
    Pieces of one length are ranked in buckets, so that a common length isn't sorted in one task.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # capacity rows at most
    plan = plan_sequences(counts, capacity)
    slots, ranks, sequence = [], defaultdict(int), 0
    for kind, times in plan:
        offset = 0
        for length in kind:
            slots.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    keys = (slots[:, 0] << 48) | slots[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
            slot = slots[np.searchsorted(keys, (length << 48) | rank, side="right") - 1]
            columns = [*batch.columns[:-1], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])]
            yield pa.record_batch(columns, names)

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [*pieces.columns, "sequence_id", "offset"]
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = before.select("length", "bucket", (F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before"))
    order = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    ranked = dealt.withColumn("order", order).join(before, ["length", "bucket"]).select(*pieces.columns, (F.col("order") - 1 + F.col("before")).alias("rank"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """All ``docs`` as token pieces in sequences; ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` variable."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(stored(token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity)), capacity)
