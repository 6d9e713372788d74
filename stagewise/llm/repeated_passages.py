"""Passages that repeat across documents, found by locally consistent naming (recompression).

A passage of ``WINDOW`` words is removed from a document if the same words also start in a document
with a smaller id.  Hashing every window of a corpus would shuffle a row per word.  Instead each
task names runs of equal tokens and then pairs of neighbours, round after round.  A name is a hash of its
parts, so it is the same in every task without a shared dictionary, and whether two neighbours are joined
depends on their names alone.  Equal passages therefore get equal symbols except near their edges.
Where a symbol's name is the smallest around, the words from there on are an anchor: about one in
fifteen words starts one, and equal passages share at least one at the same place.  Only windows
around anchors that occur in several documents are then compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.batches import SpanHashes, Words, map_texts, mixed
from stagewise.llm.tables import stored

WINDOW = 50
ROUNDS = 2
#: Words that an anchor's key covers.
ANCHOR_WORDS = 16
#: How far from a window's edge the words outside can change a name: a run and a pair of symbols a round.
EDGE = sum(2 * 2 ** k for k in range(ROUNDS))
#: Word positions within a window of which at least one, and the same in every equal window, starts an anchor.
REACH = WINDOW - ANCHOR_WORDS - EDGE + 1
_PLACE_BITS = 24


def symbols(codes: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Names and first word numbers of the symbols that ``codes`` compress to; ``text`` numbers each word's text.

    The members of a run are renamed but stay apart, so that equal pieces of runs of different
    length have equal symbols.  They are not joined with anything else.
    """
    names, starts = codes, np.arange(len(codes))
    for step in range(rounds):
        same_text = text[starts[1:]] == text[starts[:-1]]
        equal = same_text & (names[1:] == names[:-1])
        run = np.append(equal, False) | np.append(False, equal)
        names = np.where(run, mixed(names + np.uint64(step + 1)), names)
        side = (mixed(names ^ np.uint64(0xA5A5 + step)) & np.uint64(1)).astype(bool)
        joined = np.flatnonzero(same_text & side[:-1] & ~side[1:] & ~run[:-1] & ~run[1:])
        names = names.copy()
        names[joined] = mixed(names[joined] * np.uint64(3) + names[joined + 1])
        kept = np.ones(len(names), bool)
        kept[joined + 1] = False
        names, starts = names[kept], starts[kept]
    return names, starts


def anchor_places(codes: np.ndarray, text: np.ndarray, window_starts: np.ndarray) -> np.ndarray:
    """Word numbers where anchors begin: for each window the smallest name within its reach, the last if equal."""
    if not len(window_starts):
        return window_starts
    names, starts = symbols(codes, text)
    place = np.uint64((1 << _PLACE_BITS) - 1)
    lowest = np.full(len(codes) + REACH, np.iinfo(np.uint64).max)
    lowest[starts] = (names & ~place) | (place - (starts.astype(np.uint64) & place))
    width = 1
    while 2 * width <= REACH:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    first = window_starts + EDGE
    least = np.minimum(lowest[first], lowest[first + REACH - width])
    back = (place - (least & place)).astype(np.int64)
    return np.unique(first + ((back - first) & int(place)))


def _anchors(docs: DataFrame) -> DataFrame:
    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch.column("text"))
        codes, text = words.hashes(), words.text_of_word()
        places = anchor_places(codes, text, words.window_starts(WINDOW))
        keys = SpanHashes(codes)(places, places + ANCHOR_WORDS)
        return pa.record_batch([pa.array(keys.view(np.int64)), batch.column("doc_id").take(pa.array(text[places])),
                                pa.array((places - words.cuts[text[places]]).astype(np.int32))], ["key", "doc_id", "place"])

    return map_texts(docs, build, "key long, doc_id long, place int")


def _windows(docs: DataFrame) -> DataFrame:
    """Hashes of the windows that have one of the document's ``places`` within their reach."""

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch.column("text"))
        places = batch.column("places")
        sizes = np.diff(places.offsets.to_numpy())
        places = places.flatten().to_numpy() + np.repeat(words.cuts[:-1], sizes)
        marks = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(marks, np.maximum(places - EDGE - REACH + 1, np.repeat(words.cuts[:-1], sizes)), 1)
        np.add.at(marks, places - EDGE + 1, -1)
        starts = words.window_starts(WINDOW)
        starts = starts[np.cumsum(marks)[starts] > 0]
        text = words.text_of_word()[starts]
        hashes = SpanHashes(words.hashes())(starts, starts + WINDOW)
        return pa.record_batch([pa.array(hashes.view(np.int64)), batch.column("doc_id").take(pa.array(text)),
                                pa.array((starts - words.cuts[text]).astype(np.int32))], ["window", "doc_id", "place"])

    return map_texts(docs, build, "window long, doc_id long, place int")


def _first_seen(rows: DataFrame, key: str) -> DataFrame:
    """Keys that occur in several documents, with the smallest of these.

    Stored, so that a join with it deals out both sides anew and Spark can split a key that very many rows have.
    """
    return stored(rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select(key, "first"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, windows)``: word numbers where windows start that also start in a document with a smaller id."""
    anchors = stored(_anchors(docs))
    shared = anchors.join(_first_seen(anchors, "key"), "key").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    windows = stored(_windows(docs.join(shared, "doc_id")))
    repeats = windows.join(_first_seen(windows, "window"), "window").where("first < doc_id")
    return repeats.groupBy("doc_id").agg(F.collect_set("place").alias("windows"))


def _covered(starts: np.ndarray | None, count: int) -> np.ndarray:
    marks = np.zeros(count + WINDOW + 1, np.int64)
    if starts is not None:
        marks[starts] += 1
        marks[np.asarray(starts) + WINDOW] -= 1
    return np.cumsum(marks)[:count] > 0


def _with_windows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return rows.join(repeated_windows(rows.where("doc_id is not null")), "doc_id", "left")


def passage_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)`` per row: the digest of the kept words joined by one space.

    A null or empty text has no words.  Rows without an id keep all their words.
    """

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for name, text, starts in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "windows"))):
            words = (text or "").encode().split()
            gone = _covered(starts, len(words)) if starts else np.zeros(0, bool)
            kept = [w for w, g in zip(words, gone.tolist()) if not g] if starts else words
            rows.append((name, len(words), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
        names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))], names)

    return map_texts(_with_windows(docs, doc_id, text), build, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def cut_words(text: str, starts: list[int]) -> str:
    """``text`` without the words that the windows at ``starts`` cover, and without the white space after them."""
    words = Words(pa.array([text]))
    gone = _covered(starts, len(words.starts))
    first, follow = words.starts[gone], np.append(words.starts[1:], len(words.data))[gone]
    marks = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(marks, first, 1)
    np.add.at(marks, follow, -1)
    return words.data[np.cumsum(marks)[:-1] == 0].tobytes().decode()


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of the text; other rows and columns stay as they are."""
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")).where("doc_id is not null")
    found = repeated_windows(rows).select(F.col("doc_id").alias("__document"), F.col("windows").alias("__windows"))

    @F.pandas_udf("string")
    def cut(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, windows in columns:
            yield pd.Series([t if t is None or w is None else cut_words(t, w) for t, w in zip(texts, windows)], dtype=object)

    joined = docs.join(found, docs[doc_id].cast("long") == found["__document"], "left")
    return joined.withColumn(text, cut(text, "__windows")).select(docs.columns)
